"""End-to-end CLI tests, from CSV ingestion to the dashboard."""

import os
import shlex

import pytest

from tests.rows import make_csv_line
from tests.support import collect_tuples
from tillhouse.cli import build_parser, execute
from tillhouse.ingest.publish import read_published_orders
from tillhouse.schemas import WIRE_NAMES
from tillhouse.serving.samples import read_export
from tillhouse.sources.lake import Lake
from tillhouse.sources.topics import FolderTopic
from tillhouse.streaming.upserts import current_orders


@pytest.fixture
def tillhouse(spark, lake, capsys):
    """Provide a CLI runner that returns stdout with spaces removed, to ignore table padding."""

    def run(command: str) -> str:
        execute(
            spark,
            build_parser({"LAKE_ROOT": lake.root}).parse_args(shlex.split(command)),
        )
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_csv_to_dashboard_end_to_end(spark, tillhouse, lake, tmp_path):
    file = tmp_path / "orders.csv"
    source_arg = f"--source {tmp_path}/topic"
    batch_lake = f"{tmp_path}/batch"
    lines = (
        make_csv_line(),
        make_csv_line(order_id="O-2", city='"Upper\nArl"'),
        make_csv_line(quantity="two"),
    )
    file.write_text("\n".join([",".join(WIRE_NAMES), *lines]))

    assert "|true|3|0|2|1|" in tillhouse(f"check {file}")
    assert "sent2,rejected1" in tillhouse(f"publish {file} {source_arg}")
    assert "|finished|2|3|1|" in tillhouse("progress")
    assert '{"OrderID":"O-1"' in tillhouse(f"peek-topic {source_arg}")
    assert "|silver|2|2|" in tillhouse(
        f"stream {source_arg} --close-out --max-per-batch 1"
    )
    assert "|O-2|" in tillhouse("peek-bronze")
    assert "|lost_orders|" in tillhouse("losses")
    assert "|silver_sales|Veland|2|4|" in tillhouse(
        "catalog --database test_cli --count"
    )
    assert "|kpi|total_revenue|40.0|" in tillhouse("dashboard --database test_cli")

    tillhouse(f"export {tmp_path}/january --year 2020 --month 1")
    assert collect_tuples(read_export(spark, f"{tmp_path}/january"), "city") == [
        ("Arl",),
        ("Upper\nArl",),
    ]

    tillhouse(f"follow orders quarantine {source_arg} --once --history {lake.root}")
    assert collect_tuples(current_orders(lake), "order_id") == [("O-1",), ("O-2",)]
    assert "|1|1|2|" in tillhouse(f"replay {source_arg} --max-per-batch 1")

    assert "|silver|2|2|" in tillhouse(
        f"rebuild --lake {batch_lake} --history {lake.root}"
    )
    backfill_output = tillhouse(
        f"backfill --lake {batch_lake} --history {lake.root} --year 2020"
    )
    assert "|2020|1|2|2|4|" in backfill_output
    assert "|2020|1|2|4|2|1|1|" in tillhouse(f"compact --lake {batch_lake}")
    tillhouse(f"rebuild --lake {batch_lake} --history {lake.root}")
    assert len(tillhouse(f"unused silver --lake {batch_lake}").split()) == 2


def test_watch_publishes_each_file_once(spark, tillhouse, tmp_path):
    inbox = tmp_path / "inbox"
    topic = FolderTopic(f"{tmp_path}/topic")
    inbox.mkdir()
    (inbox / "empty.csv").touch()
    for names in (["monday"], [], ["copy [1] {old} 100%"]):
        for name in names:
            file = inbox / f"{name}.csv"
            file.write_text(",".join(WIRE_NAMES) + "\n" + make_csv_line(order_id=name))
            os.utime(file, (1e9, 1e9) if "old" in name else None)
        tillhouse(f"watch {inbox} --source {topic.path} --once")
    published = collect_tuples(read_published_orders(spark, topic), "order_id")
    assert published == [("copy [1] {old} 100%",), ("monday",)]


def test_rebuild_with_missing_history_path_fails_without_committing(
    spark, tillhouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        tillhouse(f"rebuild --lake {tmp_path}/batch --history {tmp_path}/nowhere")
    assert Lake(spark, f"{tmp_path}/batch").silver.head() == (0, {})


def test_job_writes_full_result_to_output(spark, tillhouse, odd_dir, tmp_path):
    tillhouse(f"--output {tmp_path}/profile run bronze_field_profile {odd_dir}")
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 20


def test_job_accepts_only_supported_settings(tillhouse, odd_dir, lake):
    tillhouse(
        f"run silver_month_detail {odd_dir} lake_root={lake.root} year=2021 month=12"
    )
    assert collect_tuples(lake.silver.read().select("year", "month").distinct()) == [
        (2021, 12)
    ]
    assert "|2020-02-29|" in tillhouse(
        f"run rolling_daily_revenue {odd_dir} first_day=2020-02-28"
    )
    with pytest.raises(SystemExit, match="first_day"):
        tillhouse(f"run rolling_daily_revenue {odd_dir} year=2020")


def test_environment_variables_provide_defaults():
    environment = {
        "KAFKA_BROKER": "broker:9092",
        "KAFKA_TOPIC": "sales",
        "LAKE_ROOT": "/lake",
    }
    args = build_parser(environment).parse_args(["stream"])
    assert (args.source, args.topic, args.lake) == (
        "kafka://broker:9092",
        "sales",
        "/lake",
    )
    with pytest.raises(SystemExit):
        build_parser({}).parse_args(["stream"])
