"""CSV readers on small files made up for the tests, with the awkward cases of real extracts."""

import gzip

import pytest

from marketstar.sources.csv import (LoadRejected, load_csv_by_name, read_csv_dialect, read_csv_inferred,
                                    read_csv_normalized)
from marketstar.sources.landing import SeedCheckFailed, load_seed_lookup
from marketstar.sources.schemas import RAW_SCHEMAS


def write(path, text, encoding="utf-8"):
    path.write_bytes(text.encode(encoding))
    return str(path)


def test_inferred_read_keeps_quoted_commas_quotes_and_line_breaks(spark, tmp_path):
    # Made-up review rows.
    path = write(tmp_path / "r.csv", 'review_id,order_id,review_score,message,created\n'
                 'r1,o1,5,"fast, good ""really""\nthanks",2018-01-02 03:04:05\n'
                 'r2,o2,,"",2018-01-03 00:00:00\n'
                 'r3,o3,1,,\n')
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"review_id": "string", "order_id": "string", "review_score": "int",
                               "message": "string", "created": "timestamp_ntz"}
    rows = {r.review_id: r for r in df.collect()}
    assert rows["r1"].message == 'fast, good "really"\nthanks'
    assert rows["r2"].review_score is None and rows["r2"].message == ""
    assert rows["r3"].message is None and rows["r3"].created is None


def test_dialect_read_trims_and_maps_null_tokens_in_plain_and_gzip(spark, tmp_path):
    # Made-up customer rows in a loose dialect.
    text = ('customer_id,customer_city,customer_zip_code_prefix\n'
            '  "k1" , "Sao  Paulo " ,01234\n'
            'k2,NULL,""\n'
            '"k3",,  "NULL"  \n')
    plain = write(tmp_path / "c.csv", text)
    zipped = tmp_path / "c2.csv.gz"
    zipped.write_bytes(gzip.compress(text.encode()))
    df = read_csv_dialect(spark, [plain, str(zipped)])
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == sorted([("k1", "Sao  Paulo", "01234"), ("k2", None, None), ("k3", None, None)] * 2)


def test_normalized_read_lower_cases_names_and_keeps_leading_zeros(spark, tmp_path):
    path = write(tmp_path / "s.csv", "Seller_State,SELLER_ID,Seller_Zip,Rating\nSP,s1,01234,4\n RJ ,s2,20000,5\n")
    df = read_csv_normalized(spark, path)
    assert df.columns == ["seller_state", "seller_id", "seller_zip", "rating"]
    assert dict(df.dtypes)["seller_zip"] == "string" and dict(df.dtypes)["rating"] == "int"
    assert sorted(tuple(r) for r in df.collect()) == [(" RJ ", "s2", "20000", 5), ("SP", "s1", "01234", 4)]


def test_load_by_name_binds_by_name_and_rejects_a_bad_value_whole(spark, tmp_path):
    good = write(tmp_path / "ok.csv", "PRICE,Order_Id,extra,seller_id,FREIGHT_VALUE,order_item_id,"
                 "shipping_limit_date,Product_Id\n10.50,o1,x,s1,1.25,1,2018-01-01 10:00:00,p1\n")
    df = load_csv_by_name(spark, good, RAW_SCHEMAS["order_items"])
    assert df.columns == [f.name for f in RAW_SCHEMAS["order_items"].fields]
    row = df.first()
    assert (row.order_id, str(row.price), str(row.freight_value)) == ("o1", "10.50", "1.25")
    bad = write(tmp_path / "bad.csv", "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,"
                "freight_value\no1,1,p1,s1,2018-01-01 10:00:00,abc,1.00\n")
    with pytest.raises(LoadRejected):
        load_csv_by_name(spark, bad, RAW_SCHEMAS["order_items"]).count()
    too_big = write(tmp_path / "big.csv", "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,"
                    "freight_value\no1,1,p1,s1,2018-01-01 10:00:00,12345678901234.5,1.00\n")
    with pytest.raises(LoadRejected):
        load_csv_by_name(spark, too_big, RAW_SCHEMAS["order_items"]).select("order_id").count()


def test_normalized_read_keeps_declared_columns_as_text(spark, tmp_path):
    path = write(tmp_path / "s.csv", "Seller_ID,Seller_Zip,Rating\ns1,20000,4\ns2,30000,5\n")
    df = read_csv_normalized(spark, path, text_columns=["seller_zip"])
    assert dict(df.dtypes) == {"seller_id": "string", "seller_zip": "string", "rating": "int"}


def test_load_by_name_rejects_digits_that_do_not_fit(spark, tmp_path):
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    for price, fits in (("10.555", False), ("10.550", True), ("-3", True), ("1e1", True), ("0.001", False)):
        path = write(tmp_path / f"p{price}.csv", f"{header}o1,1,p1,s1,2018-01-01 10:00:00,{price},1.00\n")
        if fits:
            assert float(load_csv_by_name(spark, path, RAW_SCHEMAS["order_items"]).first().price) == float(price)
        else:
            with pytest.raises(LoadRejected):
                load_csv_by_name(spark, path, RAW_SCHEMAS["order_items"])


def test_files_without_line_breaks_in_values_are_read_by_several_tasks(spark, tmp_path):
    header = "order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
    rows = "".join(f"o{i},1,p1,s1,2018-01-01 10:00:00,1.00,1.00\n" for i in range(4000))
    path = write(tmp_path / "items.csv", header + rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = load_csv_by_name(spark, path, RAW_SCHEMAS["order_items"], multi_line=False)
        assert df.rdd.getNumPartitions() > 1 and df.count() == 4000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_seed_loader_drops_bom_and_checks_keys(spark, tmp_path):
    ok = write(tmp_path / "seed.csv", "﻿product_category_name,product_category_name_english\n"
               "beleza_saude,health_beauty\nbrinquedos,toys\n")
    df = load_seed_lookup(spark, ok)
    assert df.columns == ["product_category_name", "product_category_name_english"]
    assert df.count() == 2
    dup = write(tmp_path / "dup.csv", "﻿product_category_name,product_category_name_english\n"
                "a,x\nb,x\n")
    with pytest.raises(SeedCheckFailed):
        load_seed_lookup(spark, dup)
