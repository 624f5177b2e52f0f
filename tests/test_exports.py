import base64
import csv
import json
from pathlib import Path
from random import Random

from pyspark.sql import functions as F

from tests.brute_force import exports as brute_force
from tests.brute_force import values as v
from tests.support import assert_same_rows, make_df, record, setting, utc
from tillflow.catalog import CUSTOMERS, PRODUCTS, TABLES
from tillflow.functions.csv_text import split_record
from tillflow.operators.json_arrays import read_array_files
from tillflow.plans import exports, ingest
from tillflow.queries import all_queries
from tillflow.sources.drops import read_drop_folder, read_json_folder

AS_OF_TIME = utc(2024, 6, 1)


def number_lines(files: dict[str, list]) -> list[tuple]:
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_export_lines_df(spark, files: dict[str, list[str]]):
    return make_df(
        spark,
        "export_lines",
        [
            dict(zip(["file_path", "line_no", "line"], row))
            for row in number_lines(files)
        ],
    )


def test_multiline_csv_records_are_preserved_across_input_splits(
    spark, tmp_path, small_groups
):
    rng = Random(5)
    values = [
        "plain",
        "",
        "a,b",
        '"',
        "\n",
        '"\n"',
        ',\r\n,"',
        "one\n\ntwo\nthree",
        "é",
    ]
    records = [rng.choices(values, k=3) for _ in range(60)]
    (tmp_path / "a b+c%20").mkdir()
    with open(
        tmp_path / "a b+c%20" / "x.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file).writerows(records)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "200"):
        parsed_df = read_drop_folder(spark, tmp_path).withColumn(
            "line", split_record(F.col("line"))
        )
    assert_same_rows(parsed_df, number_lines({"a b+c%20/x.csv": records}))


def test_unbalanced_quote_affects_only_its_own_line(spark, tmp_path):
    # Synthetic, intentionally malformed input.
    files = {
        "bad.csv": [
            "a,b",
            '5" nail,1',
            '2,"sound\nbreak"',
            '3,"cut off',
            "4,x",
            '5,"y"',
            '6,"cut off',
            "7,z",
        ],
        "notes.txt": ['"not', 'a record"'],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8-sig")
    assert_same_rows(read_drop_folder(spark, tmp_path), number_lines(files))


def test_single_line_json_array_is_split_across_tasks(spark, tmp_path, small_groups):
    rng = Random(6)
    values = [
        "plain",
        "}",
        "}}",
        '"}',
        "\\",
        '\\"},{',
        "é}",
        None,
        1.5,
        {"inner": ["}", {}]},
        [],
    ]
    valid_records = [
        {"a}": rng.choice(values), "b": rng.choice(values)} for _ in range(80)
    ]
    # All but the first three files are intentionally malformed.
    file_contents = {
        "line.json": json.dumps(valid_records, ensure_ascii=False),
        "marked.json": "\ufeff" + json.dumps(valid_records[:9], indent=1) + "\r\n",
        "short.json": '[7,{"a":1}]\n',
        "brace.json": '[{"a":1}]}',
        "marked_brace.json": '\ufeff[{"a":1}]}',
        "quote.json": '[{"a":"5" nail"},' + json.dumps([{"a": "x"}] * 80)[1:],
        "broken_string.json": '[{"a":"one\ntwo"}]',
        "cut.json": json.dumps(valid_records[:9])[:-1],
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        lines = read_json_folder(spark, tmp_path).collect()
    assert max(len(row.line) for row in lines) < 80

    result = read_array_files(
        make_df(spark, "export_lines", [row.asDict() for row in lines])
    )
    expected_arrays = {
        name: json.loads(text.encode())
        for name, text in list(file_contents.items())[:3]
    }
    elements = [
        (row.file_path, row.element_no, json.loads(row.text))
        for row in result.elements.collect()
    ]
    assert_same_rows(elements, number_lines(expected_arrays))
    assert_same_rows(
        result.unreadable.select("file_path"),
        zip(file_contents.keys() - expected_arrays),
    )


def test_conversion_writes_typed_records_and_overwrites_previous_output(spark, lake):
    exports.convert_to_json(
        lake, make_export_lines_df(spark, {"d/old.csv": ["a", "1", "1,2"]})
    )
    files = {
        "d/shop_stock_dataset.csv": [
            "name,count\r",
            '"a ""b""",007\r',
            "12,NA\r",
            "broken\r",
        ]
    }
    exports.convert_to_json(lake, make_export_lines_df(spark, files))
    root = Path(exports.json_root(lake))
    part_files = [
        (str(part.parent.relative_to(root)), part.read_text())
        for part in root.rglob("part-*")
    ]
    written_records = [
        (folder, json.loads(line))
        for folder, text in part_files
        for line in text.splitlines()
    ]
    expected_records = [{"name": 'a "b"', "count": 7}, {"name": "12", "count": None}]
    assert_same_rows(
        written_records, [("d/stock.json", record) for record in expected_records]
    )
    assert_same_rows(
        lake.read(exports.BROKEN_LINES), [("d/shop_stock_dataset.csv", 4, "broken\r")]
    )


def test_unreadable_array_files_are_reported(spark, lake):
    file_contents = {
        "sound": '[{"Product_Id": "p"}]',
        "empty": "[]",
        "cut": '[{"product_id": "q"}, {',
        "flawed": "[1, tru]",
    }
    lines_df = make_export_lines_df(
        spark,
        {f"{folder}/products.json": [text] for folder, text in file_contents.items()},
    )
    assert_same_rows(
        exports.read_json_datasets(lake, lines_df)[PRODUCTS].select("product_id"),
        [("p",)],
    )
    expected_errors = [
        ("cut/products.json", "not_one_array"),
        ("flawed/products.json", "malformed_element"),
    ]
    assert_same_rows(lake.read(exports.UNREADABLE_FILES), expected_errors)


def test_incremental_load_processes_only_new_lines(spark, lake):
    first_batch = {
        f"2/{CUSTOMERS.export_file}": ["CUSTOMER_CITY,customer_id", "NA,007", "x,", "x"]
    }
    second_batch = {
        f"1/{CUSTOMERS.export_file}": ["customer_id,reward_points", "007,5", "8,"]
    }
    for files in (first_batch, first_batch | second_batch, first_batch | second_batch):
        exports.load_exports(lake, make_export_lines_df(spark, files), AS_OF_TIME)
    customers_df = lake.read(CUSTOMERS.stored_name).select(
        "customer_id", "customer_city", "reward_points"
    )
    assert_same_rows(customers_df, [("007", "", 0), ("8", "", None)])
    expected_outcomes = [
        ("loaded", 2),
        ("duplicate", 1),
        ("missing_key", 1),
        ("broken_line", 1),
    ]
    assert_same_rows(
        lake.read(exports.LINE_TRACE).groupBy("outcome").count(), expected_outcomes
    )
    rejected_df = lake.read(exports.REJECTED_LINES).select("line", "reason")
    assert_same_rows(rejected_df, [("x,", "missing_key"), ("x", "broken_line")])


def test_file_and_stream_dead_letters_do_not_collide(spark, lake):
    exports.load_exports(
        lake,
        make_export_lines_df(spark, {CUSTOMERS.export_file: ["customer_id", "NA"]}),
        AS_OF_TIME,
    )
    ingest.append_records(
        lake,
        make_df(spark, "stream_records", [record(i, "coupons", {}) for i in range(4)]),
    )
    assert lake.read(ingest.DEAD_LETTERS).count() == 5


def test_converted_files_are_published_unaltered_and_in_order(spark, dataset):
    table_by_filename = {table.export_file: table.name for table in TABLES}
    expected = {}
    for path, record_no, _, _, column, text, value in brute_force.convert_csv_exports(
        dataset
    ):
        if table := table_by_filename.get(path.rsplit("/", 1)[-1]):
            expected.setdefault((table, path, record_no), {})[column] = (
                text if value is None else value
            )
    for path, lines in brute_force._files(dataset).items():
        elements = (
            v.parse_json("\n".join(lines.values()))
            if path.rsplit("/", 1)[-1] == "products.json"
            else None
        )
        for record_no, element in enumerate(
            elements if isinstance(elements, list) else [], start=1
        ):
            expected["products", path, record_no] = element

    rows = (
        all_queries()["publish_converted_files"](spark, dataset.folder)
        .orderBy("sequence_number")
        .collect()
    )
    published = {
        (row.partition_key, row.file_path, row.record_no): json.loads(
            base64.b64decode(row.data)
        )
        for row in rows
    }
    assert published == expected and len({row.sequence_number for row in rows}) == len(
        rows
    ) == len(expected)
    assert list(published) == sorted(
        expected, key=lambda key: (exports.PUBLISH_ORDER.index(key[0]), *key[1:])
    )
    field_counts = [
        (
            (len(payload), [*payload.values()].count(None))
            if isinstance(payload, dict)
            else (None, None)
        )
        for payload in published.values()
    ]
    assert [(row.fields, row.null_fields) for row in rows] == field_counts
