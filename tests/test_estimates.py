"""Compare sketch estimates with exact results on a feed large enough to force approximation."""

import math

import pytest
from pyspark.sql.functions import expr

from rosterline.plans import estimates
from rosterline.statements import resolve_query
from tests.comparison import connect
from tests.samples import make_df, record, write_folder


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("wide")
    column_exprs = {
        "npi": "if(id % 3 = 0, '9999999999', lpad(string(pmod(hash(id), 90000)), 10, '0'))",
        "tin": "lpad(string(pmod(hash(id, 1), if(id % 11 = 0, 40, 60000))), 9, '0')",
        "phone": "string(int(1 / (0.0001 + pmod(hash(id, 2), 10000) / 10000)))",
        "email": "if(id % 2 = 0, '', concat(id, '@clinic.example'))",
        "source_system": "array('a', 'a', 'b', 'c', NULL)[pmod(hash(id, 3), 5)]",
        "batch_at": "timestamp_ntz '2026-01-01 06:00:00' + make_dt_interval(int(id % 70))",
        "ingested_at": "timestamp_ntz '2026-01-09 00:00:00' - make_dt_interval(0, 0, 0, id * 7)",
    }
    df = make_df(spark, [record()]).withColumn(
        "id", expr("explode(sequence(1, 120000))")
    )
    df = df.repartition(4).withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    )
    df.drop("id").write.parquet(str(output_dir / "raw_provider.parquet"))
    return str(output_dir)


@pytest.fixture(params=["awkward_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return (
        connect(data_dir)
        .sql(resolve_query(f"-- uses: standard_records\n{query}"))
        .fetchall()
    )


def test_provider_counts(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT ['system_month', 'system', 'month', 'all'][grouping(source_system, month) + 1],
            source_system, month, count(*),
            count(DISTINCT npi) FILTER (length(npi) = 10),
            count(DISTINCT tin) FILTER (length(tin) = 9)
        FROM (SELECT *, date_trunc('month', batch_at)::DATE AS month FROM standard_records)
        GROUP BY CUBE (source_system, month)
        """,
    )
    approx_rows = estimates.approx_provider_counts(spark, data_dir).collect()
    approx_counts = {row[:4]: row[4:] for row in approx_rows}
    assert approx_counts == {
        row[:4]: pytest.approx(row[4:], rel=0.05, abs=2) for row in exact_rows
    }


def test_delivery_lag(spark, data_dir):
    exact_lags = run_exact_query(
        data_dir,
        """
        SELECT source_system, list_sort(list(epoch(batch_at - ingested_at) / 3600))
        FROM raw_provider WHERE ingested_at IS NOT NULL GROUP BY ALL
        """,
    )
    approx_by_source = {
        row[0]: row for row in estimates.approx_delivery_lag(spark, data_dir).collect()
    }
    assert len(approx_by_source) == len(exact_lags)
    for source_system, hours in exact_lags:
        row, n = approx_by_source[source_system], len(hours)
        assert row[1:4] == (n, sum(h > 24 for h in hours), sum(h > 48 for h in hours))
        for q, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


def test_frequent_identifiers(spark, data_dir):
    [(total,)] = run_exact_query(data_dir, "SELECT count(*) FROM raw_provider")
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT name, value, count(*)
        FROM standard_records UNPIVOT (value FOR name IN (npi, tin, phone, email))
        WHERE value <> '' GROUP BY ALL
        """,
    )
    exact_counts = {(name, value): count for name, value, count in exact_rows}
    approx_counts = {
        r[:2]: r[2]
        for r in estimates.approx_frequent_identifiers(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("records", [0, 2])
def test_frequent_identifiers_with_empty_partitions(
    spark, tmp_path, like_a_cluster, records
):
    data_dir = write_folder(
        tmp_path, raw_provider=[record(phone=None, email="")] * records
    )
    approx_rows = estimates.approx_frequent_identifiers(spark, data_dir).collect()
    assert (
        sorted(approx_rows)
        == [("npi", "4455667788", 2), ("tin", "908070605", 2)][:records]
    )


def test_source_overlap(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT source_system, list(DISTINCT npi) FROM standard_records
        WHERE length(npi) = 10 AND source_system IS NOT NULL GROUP BY ALL
        """,
    )
    npis = {source_system: set(npi_list) for source_system, npi_list in exact_rows}
    pairs = estimates.approx_source_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in pairs) == sorted(
        (a, b) for a in npis for b in npis if a < b
    )
    for a, b, union_size, intersection_size, jaccard in pairs:
        tolerance = max(0.05 * len(npis[a] | npis[b]), 2)
        assert abs(union_size - len(npis[a] | npis[b])) <= tolerance
        assert abs(intersection_size - len(npis[a] & npis[b])) <= tolerance
        assert jaccard == intersection_size / union_size
