"""Partitioned writes and partition replacement on handmade rows with odd keys."""

from __future__ import annotations

from collections import Counter

from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, TARGET_COLUMNS, register_schema
from markreg.session import run_dir, run_name
from markreg.sinks import catalog, tables


def _rows(spark, keyed: list[tuple[str, str | None]]):
    i = REGISTER_COLUMNS.index(COUNTRY_KEY)
    data = []
    for number, key in keyed:
        row = [None] * len(REGISTER_COLUMNS)
        row[0], row[i] = number, key
        data.append(tuple(row))
    return spark.createDataFrame(data, register_schema())


def _keys(df):
    return Counter((r.registration_number, r[COUNTRY_KEY]) for r in df.collect())


def _database(spark):
    db = run_name("sink_test")
    catalog.create_database(spark, db, f"{run_dir(spark, 'sink_test')}/db")
    return db


def test_null_and_empty_keys_share_a_partition(spark):
    table = f"{_database(spark)}.t"
    tables.append_partitioned(_rows(spark, [("1", "RU"), ("2", ""), ("3", None), ("4", " RU"), ("5", "ru")]), table)
    back = tables.read_partitioned(spark, table)
    assert back.columns == list(TARGET_COLUMNS)
    assert _keys(back) == Counter({("1", "RU"): 1, ("2", None): 1, ("3", None): 1, ("4", " RU"): 1, ("5", "ru"): 1})


def test_keys_too_long_for_a_folder_name_read_back_whole(spark):
    # Made-up dirt: free text shifted into the key field, longer than a folder name may be.
    long_key = "135 Linden Strasse, Tenhaven; корп. 1 " * 40
    table = f"{_database(spark)}.t"
    tables.append_partitioned(_rows(spark, [("1", long_key), ("2", long_key), ("3", "RU")]), table)
    back = tables.read_partitioned(spark, table)
    assert _keys(back) == Counter({("1", long_key): 1, ("2", long_key): 1, ("3", "RU"): 1})
    assert spark.table(table).select(COUNTRY_KEY).distinct().count() == 2
    assert _keys(tables.read_partition(spark, table, long_key)) == Counter({("1", long_key): 1, ("2", long_key): 1})
    tables.replace_partitions(spark, _rows(spark, [("4", long_key)]), table)
    assert _keys(tables.read_partitioned(spark, table)) == Counter({("4", long_key): 1, ("3", "RU"): 1})
    folder = f"{run_dir(spark, 'sink_test')}/long"
    tables.write_folder(_rows(spark, [("5", long_key)]), folder)
    assert _keys(tables.read_folder(spark, folder)) == Counter({("5", long_key): 1})


def test_replace_partitions_keeps_other_keys_and_repeats_cleanly(spark):
    table = f"{_database(spark)}.t"
    catalog.create_text_table(spark, table, REGISTER_COLUMNS)
    tables.replace_partitions(spark, _rows(spark, [("1", "RU"), ("2", "DE"), ("3", None), ("3", None)]), table)
    before = spark.conf.get(tables.PARTITION_OVERWRITE_KEY, None)
    for _ in range(2):
        tables.replace_partitions(spark, _rows(spark, [("9", "RU"), ("8", "")]), table)
    assert spark.conf.get(tables.PARTITION_OVERWRITE_KEY, None) == before
    assert _keys(tables.read_partitioned(spark, table)) == Counter({("9", "RU"): 1, ("2", "DE"): 1, ("8", None): 1})


def test_folder_keys_stay_text(spark):
    folder = f"{run_dir(spark, 'sink_test')}/out"
    tables.write_folder(_rows(spark, [("1", "007"), ("2", "7"), ("3", "")]), folder)
    back = tables.read_folder(spark, folder)
    assert dict(back.dtypes)[COUNTRY_KEY] == "string"
    assert _keys(back) == Counter({("1", "007"): 1, ("2", "7"): 1, ("3", None): 1})


def test_insert_limited_bounds_rows(spark):
    table = f"{_database(spark)}.t"
    catalog.create_text_table(spark, table, REGISTER_COLUMNS)
    tables.insert_limited(spark, _rows(spark, [(str(i), "RU" if i % 2 else "DE") for i in range(50)]), table, 7)
    assert spark.table(table).count() == 7


def test_clean_table_name(spark):
    df = spark.createDataFrame([("register-extract-2024.CSV",), ("a b_ü",)], "n string")
    got = [r[0] for r in df.select(catalog.clean_table_name("n")).collect()]
    assert got == ["register_extract_2024_csv", "a_b__"]
    assert catalog.clean_name("X-1.y") == "x_1_y"


def test_small_side_broadcasts_only_small_frames(spark):
    from markreg.operators.joins import small_side

    small = spark.range(10)
    big = spark.range(1000)
    plan_small = spark.range(5).join(small_side(small, max_rows=100), "id")._jdf.queryExecution().optimizedPlan()
    plan_big = spark.range(5).join(small_side(big, max_rows=100), "id")._jdf.queryExecution().optimizedPlan()
    assert "broadcast" in plan_small.toString().lower()
    assert "broadcast" not in plan_big.toString().lower()
