from tests.compare import assert_same_rows, rows_of_spark
from tickpress.operators import returns as RT
from tickpress.plans.prices import daily_returns


def test_correlation_blocks_agree(spark, sf):
    rets = daily_returns(spark, sf).cache()
    whole = RT.return_correlation_matrix(rets)
    blocked = RT.return_correlation_matrix(rets, block=5)
    cols = whole.columns
    assert_same_rows(rows_of_spark(blocked, cols), rows_of_spark(whole, cols), rel=1e-9, abs_tol=1e-12)
    assert whole.count() > 0


def test_ewma_recursion(spark):
    rows = [("A", f"2024-01-0{d}", r) for d, r in [(1, 0.01), (2, None), (3, -0.02), (4, 0.03)]]
    df = spark.createDataFrame(rows, "Company string, Date string, log_ret double").selectExpr(
        "Company", "CAST(Date AS DATE) AS Date", "log_ret")
    got = [r["ewma_vol"] for r in RT.ewma_volatility(df).orderBy("Date").collect()]
    v = 0.01 ** 2
    want = [v ** 0.5]
    for r in (-0.02, 0.03):
        v = 0.94 * v + 0.06 * r * r
        want.append(v ** 0.5)
    assert len(got) == 3 and all(abs(a - b) < 1e-15 for a, b in zip(got, want))
