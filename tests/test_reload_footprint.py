"""Test the shuffle cost of a reload when most rows already exist in the target table."""

from pyspark.sql.functions import col

from capcurve.sources import tables
from capcurve.sources.scratch import materialize
from tests.support import assert_same_rows, settings, measure_shuffle_bytes


def test_reload_shuffles_only_keys_of_existing_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_SHUFFLED_BYTES", 0)
    # Synthetic wide rows. A null key never matches an existing key, so its row is treated as new.
    df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS id", "'2025-26' AS season", "sha2(string(id), 512) AS note"
    )
    df = materialize(df, "rows")
    table_spec = tables.TableSpec(
        "id bigint, season string, note string", ["id"], by_season=True
    )
    table = tables.Table(warehouse.root / "notes", table_spec, "load")
    table.insert_absent(df.filter(col("id") < 19_000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: table.near(df.select("id")).insert_absent(df)
        )
    assert_same_rows(table.read(), df)
    assert shuffle_bytes < 50 * 20_000
