import pytest

from tests.support import assert_same_rows, change, record, utc, write_tables
from tillflow.catalog import CUSTOMERS, SELLERS
from tillflow.cli import main
from tillflow.plans import models
from tillflow.queries import all_queries

AS_OF_TIME = "2024-06-30T12:00:00"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def data(tmp_path):
    tables = {
        "shop_customers": [
            {"customer_id": "c", "customer_city": "lisa", "reward_points": 1}
        ],
        "shop_orders": [
            {
                "order_id": "due",
                "customer_id": "c",
                "order_delivered_customer_date": utc(2024, 6, 20),
            }
        ],
        "shop_payments": [
            {"order_id": "due", "payment_sequential": 1, "payment_value": 41.25}
        ],
        "stream_records": [
            record(1, "sellers", {"seller_id": "s", "seller_state": "too long"})
        ],
        "change_log": [change(SELLERS, "c", 1, {"seller_id": "s"})],
    }
    return write_tables(tmp_path / "data", tables)


def test_queries_are_listed_and_run(spark, run, data, tmp_path):
    assert [line.split()[0] for line in run("list").splitlines()] == list(all_queries())
    run("query", "previous_month_city_revenue", data, "--out", tmp_path / "out")
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), [("lisa", 41.25)])


def test_published_tables_can_be_ingested(run, data, lake, tmp_path):
    run(
        "publish",
        data,
        tmp_path / "feed" / "stream_records.parquet",
        "--tables",
        "customers",
    )
    run("ingest", tmp_path / "feed", lake.root, "--drain")
    assert "lisa" in run("show", lake.root, "shop_customers")


def test_drop_folder_files_are_converted_and_loaded(spark, run, lake, tmp_path):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    (drop_dir / SELLERS.export_file).write_text("seller_id\ns\n")
    assert (
        spark.read.json(run("convert", drop_dir, lake.root).strip() + "/sellers.json")
        .head()
        .seller_id
        == "s"
    )
    assert "loaded" in run("load", drop_dir, lake.root)


def test_drop_folder_files_are_converted_published_and_ingested(run, lake, tmp_path):
    (tmp_path / "drops" / "day 1").mkdir(parents=True)
    (tmp_path / "drops" / "day 1" / CUSTOMERS.export_file).write_text(
        "customer_id,customer_zip_code_prefix\na,1\nb,x\na,2\n"
    )
    converted_dir = run("convert", tmp_path / "drops", lake.root).strip()
    run(
        "publish-files",
        converted_dir,
        lake.root,
        tmp_path / "feed" / "stream_records.parquet",
    )
    run("ingest", tmp_path / "feed", lake.root, "--drain", "--batch-records", 2)
    customers_df = lake.read(CUSTOMERS.stored_name).select(
        "customer_id", "customer_zip_code_prefix", "reward_points"
    )
    assert_same_rows(customers_df, [("a", 1, 0)])
    assert_same_rows(
        lake.read("dead_letters").select("reason", "column_name"),
        [("bad_type", "customer_zip_code_prefix")],
    )


def test_drop_folder_json_datasets_are_published(spark, run, lake, tmp_path):
    drop_dir = tmp_path / "drops"
    stream_path = str(tmp_path / "stream")
    drop_dir.mkdir()
    (drop_dir / "order_items.json").write_text(
        '[\n{"order_id": "o", "order_item_id": 1}\n]'
    )
    (drop_dir / "sellers.json").write_text("[")
    assert "sellers.json" in run("publish-files", drop_dir, lake.root, stream_path)
    assert_same_rows(
        spark.read.parquet(stream_path).select("partition_key", "row_key"),
        [("items", "o|1")],
    )


def test_changes_are_routed_and_replicated(run, data, lake):
    run("route", data, lake.root, "--drain")
    run("replicate", data, lake.root, "--drain", "--tables", "sellers", "--typed")
    assert lake.read("sellers_typed").head().seller_id == "s"
    assert (
        lake.read(SELLERS.log_name).count()
        == lake.read(SELLERS.replica_name).count()
        == 1
    )
    assert "succeeded" in run("runs", lake.root, "--task", SELLERS.task_name)


def test_scheduled_jobs_run_against_same_lake(run, data, lake):
    run("seed", data, lake.root, "--tables", "customers")
    assert "due" in run("award", data, lake.root, "--clock", AS_OF_TIME)
    assert "false" not in run(
        "marts", data, lake.root, "--clock", AS_OF_TIME, "--as-table", models.CITY_MODEL
    )
    assert "|lisa|1|4|5|41.25|" in run(
        "daily", data, lake.root, "--clock", AS_OF_TIME
    ).replace(" ", "")
    assert "loaded" in run("replay", lake.root)


def test_unknown_table_is_rejected(run, capsys):
    with pytest.raises(SystemExit):
        run("replicate", "data", "lake", "--tables", "coupons")
    assert "coupons" in capsys.readouterr().err
