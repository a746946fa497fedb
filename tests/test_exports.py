"""Exported files: the stock CSV byte for byte, the log JSON lines with explicit nulls."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import tempfile

from shelfwise.schema import CELLS, INVENTORY, OPERATIONS, PRODUCTS, ZONES
from shelfwise.sources.exports import export_inventory_csv, export_operations_json

T = dt.datetime(2025, 3, 1, 8, 30, 15, 123456)


def test_inventory_csv_file_layout(spark):
    zones = spark.createDataFrame([(1, "Склад А", None)], ZONES)
    cells = spark.createDataFrame([(10, 1, 2, 3, 50, 0)], CELLS)
    # Made-up product names with a semicolon, quotes and outer blanks.
    products = spark.createDataFrame([(1, 'Бумага "A4"; белая', "P-1", None, "pack"),
                                      (2, " Кабель ", "K-2", None, "m")], PRODUCTS)
    inventory = spark.createDataFrame([(7, 10, 1, 5, T), (8, 99, 2, 3, None),
                                       (9, 10, 3, 1, T)], INVENTORY)
    folder = tempfile.mkdtemp(prefix="csv-")
    back = export_inventory_csv(spark, inventory, products, cells, zones, folder)
    files = glob.glob(f"{folder}/data-*/inventory_csv/part-*.csv")
    assert len(files) == 1
    raw = open(files[0], "rb").read().decode("utf-8")
    lines = raw.split("\n")
    assert lines[0] == "﻿Продукт;Артикул;Общее количество;Местоположения;Последнее обновление"
    assert lines[1] == ";;1;Склад А (2.3);2025-03-01 08:30:15"  # missing product sorts first
    assert lines[2] == " Кабель ;K-2;3;;"
    assert lines[3] == '"Бумага ""A4""; белая";P-1;5;Склад А (2.3);2025-03-01 08:30:15'
    rows = sorted(tuple(r) for r in back.collect())
    assert (" Кабель ", "K-2", 3, "", "") in rows
    assert ('Бумага "A4"; белая', "P-1", 5, "Склад А (2.3)", "2025-03-01 08:30:15") in rows


def test_inventory_csv_keeps_its_order_over_many_sorted_parts(spark, sf001):
    read = lambda n: spark.read.parquet(f"{sf001}/{n}.parquet")
    inventory, products = read("inventory"), read("products")
    folder = tempfile.mkdtemp(prefix="csv-")
    export_inventory_csv(spark, inventory, products, read("cells"), read("zones"), folder)
    [file] = glob.glob(f"{folder}/data-*/inventory_csv/part-*.csv")
    with open(file, encoding="utf-8-sig", newline="") as text:
        lines = list(csv.reader(text, delimiter=";"))[1:]
    named = {r.id: (r.name, r.sku) for r in products.collect()}
    want = sorted((named.get(r.product_id, ("", ""))[0].encode(), r.id, r.quantity,
                   named.get(r.product_id, ("", ""))[1]) for r in inventory.collect())
    assert [(line[0].encode(), int(line[2]), line[1]) for line in lines] == [(n, q, s or "") for n, _, q, s in want]


def test_inventory_csv_is_read_back_by_many_tasks_unless_texts_have_line_breaks(spark):
    zones = spark.createDataFrame([(1, "A", None)], ZONES)
    cells = spark.createDataFrame([(10, 1, 2, 3, 50, 0)], CELLS)
    inventory = spark.createDataFrame([(i, 10, 1, i, T) for i in range(2000)], INVENTORY)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        for name, split in (("Made-up; name", True), ("Made-up\nname", False)):
            products = spark.createDataFrame([(1, name, "P-1", None, "pack")], PRODUCTS)
            back = export_inventory_csv(spark, inventory, products, cells, zones, tempfile.mkdtemp(prefix="csv-"))
            assert (back.rdd.getNumPartitions() > 1) == split
            assert sorted((r.product_name, r.total_quantity) for r in back.collect()) == [(name, i) for i in range(2000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_operations_json_keeps_nulls_and_round_trips(spark, sf001):
    ops = spark.read.schema(OPERATIONS).parquet(f"{sf001}/operations.parquet")
    folder = tempfile.mkdtemp(prefix="json-")
    back = export_operations_json(spark, ops, folder)
    assert sorted(back.collect()) == sorted(ops.collect())
    first = open(sorted(glob.glob(f"{folder}/data-*/records/part-*.json"))[0]).readline()
    record = json.loads(first)
    assert set(record) == set(OPERATIONS.fieldNames())
    assert "to_cell_id" in record
