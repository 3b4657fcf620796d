import datetime as dt

import pytest

from candleworks.plans import reports
from candleworks.sources.tables import ConflictingDimensionRows
from tests.oracle import assert_matches_sql, dimension_conflicts, spark_rows

CASES = [
    (reports.volume_share_24h_job, reports.VOLUME_SHARE_24H_SQL),
    (reports.volume_share_by_category_24h_job, reports.VOLUME_SHARE_BY_CATEGORY_24H_SQL),
    (reports.volume_over_time_5min_job, reports.VOLUME_OVER_TIME_5MIN_SQL),
    (reports.volume_share_24h_daily_job, reports.VOLUME_SHARE_24H_DAILY_SQL),
    (reports.volume_by_bucket_history_job, reports.VOLUME_BY_BUCKET_HISTORY_SQL),
    (reports.enrich_candles_job, reports.ENRICH_CANDLES_SQL),
    (reports.symbols_without_dimension_job, reports.SYMBOLS_WITHOUT_DIMENSION_SQL),
    (reports.load_symbols_job, reports.LOAD_SYMBOLS_SQL),
    (reports.stale_symbols_job, reports.STALE_SYMBOLS_SQL),
    (reports.return_correlations_job, reports.RETURN_CORRELATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


JOINS_DIMENSION = {"volume_share_by_category_24h_job", "enrich_candles_job", "load_symbols_job", "stale_symbols_job"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd, job, sql):
    if job.__name__ in JOINS_DIMENSION and dimension_conflicts(odd):
        with pytest.raises(ConflictingDimensionRows):
            job(spark, odd).collect()
        return
    assert_matches_sql(job(spark, odd), odd, sql)


def _candle(symbol, open_time, volume, ingested_at):
    close_time = open_time + dt.timedelta(milliseconds=999)
    return (symbol, open_time, close_time, 1.0, 1.0, 1.0, 1.0, volume, 1, ingested_at)


def test_hand_written_reports(spark):
    from candleworks import schemas
    from candleworks.operators.dedup import staging_rows

    t = dt.datetime
    # Invented candles around the 24-hour bound of a report as of 2024-01-02.
    rows = [
        _candle("BTCUSDT", t(2023, 12, 31, 23, 59, 59), 1000.0, t(2024, 1, 1, 0, 0, 0)),
        _candle("BTCUSDT", t(2024, 1, 1, 0, 0, 0), 10.0, t(2024, 1, 1, 0, 0, 1)),
        _candle("BTCUSDT", t(2024, 1, 1, 0, 4, 59), 25.0, t(2024, 1, 1, 0, 5, 0)),
        _candle("BTCUSDT", t(2024, 1, 1, 0, 4, 59), 20.0, t(2024, 1, 1, 0, 5, 30)),
        _candle("ETHUSDT", t(2024, 1, 1, 0, 5, 0), 15.0, t(2024, 1, 1, 0, 5, 1)),
        _candle("ETHUSDT", t(2024, 1, 1, 0, 5, 0), 15.0, t(2024, 1, 1, 0, 5, 1)),
        _candle("DOGEUSDT", t(2024, 1, 1, 0, 5, 1), 40.0, t(2024, 1, 1, 0, 5, 2)),
        _candle("ZZZUSDT", t(2024, 1, 1, 12, 0, 0), 10.0, t(2024, 1, 1, 12, 0, 1)),
        _candle("XRPUSDT", t(2024, 1, 1, 12, 0, 0), None, t(2024, 1, 1, 12, 0, 1)),
        _candle("MATICUSDT", t(2024, 1, 2, 0, 0, 10), 5.0, t(2024, 1, 2, 0, 0, 11)),
    ]
    raw = spark.createDataFrame(rows, schemas.RAW)
    fact = staging_rows(raw)
    dim = spark.createDataFrame(
        [
            ("BTCUSDT", "Bitcoin", "L1", 2009),
            ("ETHUSDT", "Ether", "L1", 2015),
            ("DOGEUSDT", "Doge", "Meme", 2013),
            ("XRPUSDT", "Ripple", "Payment", 2012),
            ("MATICUSDT", "Polygon", "L2", 2019),
        ],
        schemas.SYMBOLS,
    )
    as_of = "2024-01-02 00:00:00"
    share = spark_rows(reports.volume_share_24h(fact, as_of))
    assert share == [
        ("DOGEUSDT", 40.0, 0.4),
        ("BTCUSDT", 30.0, 0.3),
        ("ETHUSDT", 15.0, 0.15),
        ("ZZZUSDT", 10.0, 0.1),
        ("MATICUSDT", 5.0, 0.05),
        ("XRPUSDT", None, None),
    ]
    cat = spark_rows(reports.volume_share_by_category_24h(fact, dim, as_of))
    assert cat == [("L1", 45.0, 0.45), ("Meme", 40.0, 0.4), (None, 10.0, 0.1), ("L2", 5.0, 0.05), ("Payment", None, None)]
    series = spark_rows(reports.volume_over_time_5min(fact, as_of))
    assert series == [
        (t(2024, 1, 1, 0, 0), "BTCUSDT", 30.0),
        (t(2024, 1, 1, 0, 5), "DOGEUSDT", 40.0),
        (t(2024, 1, 1, 0, 5), "ETHUSDT", 15.0),
        (t(2024, 1, 1, 12, 0), "ZZZUSDT", 10.0),
        (t(2024, 1, 1, 12, 0), "XRPUSDT", None),
        (t(2024, 1, 2, 0, 0), "MATICUSDT", 5.0),
    ]
    zero = fact.withColumn("volume", fact.volume * 0)
    assert all(r[2] is None for r in spark_rows(reports.volume_share_24h(zero, as_of)))
    assert spark_rows(reports.volume_share_24h(fact.limit(0), as_of)) == []


def test_correlations_of_known_series(spark):
    # A doubles and halves, B does the same at ten times the price, C does the opposite, D stands still.
    prices = {"A": [1, 2, 1, 2, 1], "B": [10, 20, 10, 20, 10], "C": [2, 1, 2, 1, 2], "D": [5, 5, 5, 5, 5], "E": [1, 2, None, 1, 3]}
    days = [dt.datetime(2024, 1, 1, 12) + dt.timedelta(days=n) for n in range(5)]
    rows = [(s, day, float(p), day) for s, ps in prices.items() for day, p in zip(days, ps, strict=True) if p is not None]
    rows += rows[:3] + [("A", days[0] - dt.timedelta(hours=1), 77.0, days[4])]
    fact = spark.createDataFrame(rows, "symbol string, close_time timestamp, close double, ingested_at timestamp")
    got = {(r.symbol_a, r.symbol_b): (r.days, r.correlation) for r in reports.return_correlations(fact).collect()}
    assert got == {
        ("A", "B"): (4, pytest.approx(1)),
        ("A", "C"): (4, pytest.approx(-1)),
        ("B", "C"): (4, pytest.approx(-1)),
        ("A", "D"): (4, None),
        ("B", "D"): (4, None),
        ("C", "D"): (4, None),
    }
