"""Tests that final streaming results match their SQL definitions regardless of batching or interruptions."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import shops
from tests.support import assert_same_rows, get_expected_rows, create_df, rows
from tillwise.operators.versions import deliveries_to_versions
from tillwise.queries import live
from tillwise.schema import SALE_COLUMNS
from tillwise.settings import Settings
from tillwise.sources import files
from tillwise.sources.tables import stream_table
from tillwise.streaming.csv_folder import CsvFolderWatcher
from tillwise.streaming.sales import CorrectedRevenue, CustomerRfm
from tillwise.streaming.till import ShoppingSessions, TillIngest

STREAMS = [
    name for name in vars(live) if name.startswith("stream_") and name != "stream_table"
]
STREAMED_TABLES = ("retail_sales", "till_sales", "sale_corrections", "sales_csv_lines")
NUM_BATCHES = 3


def deliver(dataset: dict[str, list[dict]], data_dir: Path, batch_id: int) -> None:
    """Write a random third of each streamed table as a new file, keeping each CSV file's lines in one batch."""
    for name, records in dataset.items():
        seeds = [record.get("file_name", index) for index, record in enumerate(records)]
        buckets = [random.Random(seed).randrange(NUM_BATCHES) for seed in seeds]
        batch = [
            row
            for row, bucket in zip(records, buckets)
            if (bucket if name in STREAMED_TABLES else 0) == batch_id
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(batch, shops.SCHEMAS[name]),
            table_dir / f"{batch_id}.parquet",
        )


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    """Run each stream in three batches, injecting a failure after each table commit in the second batch."""
    dataset = shops.make_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")
    create_text = files.create_text

    def fail_after_second_commit(session, path, text):
        create_text(session, path, text)
        if path.startswith(str(root)) and path.endswith("0000000002.json"):
            raise InterruptedError

    def run_stream(name):
        session, num_restarts = spark.newSession(), 0
        data_dir = root / name / "data"
        settings = Settings(output_dir=str(root / name / "output"))
        for batch_id in range(NUM_BATCHES):
            deliver(dataset, data_dir, batch_id)
            result = None
            while result is None:
                try:
                    result = rows(getattr(live, name)(session, str(data_dir), settings))
                except StreamingQueryException as error:
                    assert "InterruptedError" in str(error)
                    num_restarts += 1
        return result, num_restarts

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "interrupted_runs" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(files, "create_text", fail_after_second_commit)
        return {name: pool.submit(run_stream, name) for name in names}


@pytest.mark.parametrize("name", STREAMS)
def test_restarts_and_batching_do_not_affect_results(interrupted_runs, data_dirs, name):
    result, num_restarts = interrupted_runs[name].result()
    assert num_restarts > 0
    assert_same_rows(result, get_expected_rows(name, data_dirs["awkward"]))


def test_customer_table_rewrite_drops_only_superseded_rows(spark, tmp_path):
    dataset = {
        "retail_sales": [
            {"id": n, "customer_id": [1, 2, None][n % 3], "total_sale": 1.0}
            for n in range(60)
        ]
    }
    for batch_id in range(NUM_BATCHES):
        deliver(dataset, tmp_path, batch_id)
    job = CustomerRfm(spark, tmp_path / "job", rewrite_every=2)
    result_df = job.catch_up(
        stream_table(spark, str(tmp_path), "retail_sales", files_per_batch=1)
    )
    assert_same_rows(
        rows(result_df, "customer_id", "monetary_value"),
        [(1, 20.0), (2, 20.0), (None, 20.0)],
    )
    assert job.totals.read().count() == 3 and job.totals.commit().version == NUM_BATCHES


def test_long_running_stream_compacts_small_folders_without_data_loss(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwise.streaming.job.MERGE_FROM_FOLDERS", 2)
    dataset = {
        "till_sales": [
            {"id": n % 40, "sale_date": date(2024, 5, 6)} for n in range(120)
        ]
    }
    for batch_id in range(NUM_BATCHES):
        deliver(dataset, tmp_path, batch_id)
    job = TillIngest(spark, tmp_path / "job", create_df(spark, [], "category_margins"))
    result_df = job.catch_up(
        stream_table(spark, str(tmp_path), "till_sales", files_per_batch=1)
    )
    assert sorted(rows(result_df, "id")) == [(sale_id,) for sale_id in range(40)]
    assert len(job.sales.commit().folders()) < NUM_BATCHES


def test_late_sale_merges_sessions_across_month_boundary(spark, tmp_path):
    job = ShoppingSessions(spark, tmp_path)
    may_31 = date(2024, 5, 31)
    june_1 = date(2024, 6, 1)

    def ingest(batch_id, *sales):
        records = [
            {"id": n, "customer_id": 1, "sale_date": day, "sale_time": time}
            for n, day, time in sales
        ]
        job.apply(job.prepare(create_df(spark, records, "till_sales")), batch_id)
        sessions = rows(job.read(), "session_start", "session_end", "transactions")
        return sorted(
            (f"{start:%d %X}", f"{end:%d %X}", count) for start, end, count in sessions
        )

    assert (
        len(
            ingest(
                0,
                (1, may_31, "23:40:00"),
                (2, june_1, "0:40:00"),
                (3, june_1, "1:10:01"),
            )
        )
        == 3
    )
    assert ingest(1, (4, june_1, "0:10:00")) == [
        ("01 01:10:01", "01 01:10:01", 1),
        ("31 23:40:00", "01 00:40:00", 3),
    ]
    assert len(ingest(2, (5, date(2024, 1, 5), "12:00:00"))) == 3
    assert job.sessions.partitions_changed_since(2) == {"2024-01"}


def test_folder_watcher_loads_each_file_exactly_once(spark, outputs, tmp_path):
    raw_dir = tmp_path / "raw"
    header = ",".join(SALE_COLUMNS)
    raw_dir.mkdir()

    def ingest(**file_contents):
        for name, text in file_contents.items():
            (raw_dir / name.replace("_", ".")).write_text(text)
        job = CsvFolderWatcher(outputs, "sales", str(raw_dir))
        load_log = rows(job.catch_up(job.arrivals()))
        return (
            sorted((Path(name).name, *rest) for name, *rest in load_log),
            job.store.read().count(),
        )

    valid_csv = f"{header}\n" + "1,,,,,,,,,,2.50\n" * 2
    # The malformed record in the second file is synthetic.
    first_result = ingest(
        a_csv=valid_csv, b_csv=f"{valid_csv}two,,,,,,,,,,\n", notes_txt="no sales"
    )
    assert first_result == (
        [("a.csv", "loaded", 2, 2, 5.0), ("b.csv", "refused", 3, 0, None)],
        2,
    )
    assert ingest() == first_result
    assert ingest(c_csv=valid_csv) == (
        [*first_result[0], ("c.csv", "loaded", 2, 2, 5.0)],
        4,
    )


def test_correcting_oldest_and_newest_sales_reads_only_their_id_ranges(spark, tmp_path):
    job = CorrectedRevenue(spark, tmp_path)
    ids = range(0, 1_000_000, 100_000)

    def make_versions_df(sale_ids, day, total):
        sales = [
            {"id": sale_id, "received_at": datetime(2024, 5, day), "total_sale": total}
            for sale_id in sale_ids
        ]
        return job.prepare(deliveries_to_versions(create_df(spark, sales)))

    job.apply(make_versions_df(ids, 1, 1.0), 0)
    corrections_df = make_versions_df([ids[0], ids[-1]], 2, 5.0)
    for df, expected_folder_count in (
        (job.journal.read(), len(ids)),
        (job.winners_near(corrections_df), 2),
    ):
        assert (
            len({Path(path).parent for path in df.inputFiles()})
            == expected_folder_count
        )
    job.apply(corrections_df, 1)
    assert rows(job.read(), "transactions", "revenue") == [(10, 18.0)]
