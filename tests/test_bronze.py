"""Tests for bronze ingestion of files, topics and collections. All file contents and credentials are synthetic."""

import gzip
import os
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.datasource import DataSource, DataSourceReader

from tests.compare import assert_same_rows
from tests.frames import ParquetStreamSource, utc_timestamp, create_df, make_message
from tillhouse.config import Endpoint, load_config
from tillhouse.jobs.bronze import BronzeJob, HeaderDriftError
from tillhouse.operators.unions import union_by_name
from tillhouse.plans.bronze import StoredBronze
from tillhouse.sources import topics
from tillhouse.sources.csv_types import explode_rescued_data
from tillhouse.sources.documents import EmptyCollectionError
from tillhouse.sources.secrets import redact

FINDING_COLUMNS = ("reason", "column_name", "raw_text")


@pytest.fixture
def land(tmp_path):
    def write_file(name, text):
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
        return path

    return write_file


@pytest.fixture
def job_with(warehouse, tmp_path):
    return lambda **overrides: BronzeJob(
        warehouse, load_config(landing={"root": str(tmp_path)}, **overrides)
    )


def get_logged_runs(job):
    return [
        (row.execution_status, row.records_processed)
        for row in job.log.read().orderBy("start_time").collect()
    ]


def test_loads_each_file_once_and_preserves_text(job_with, land):
    job = job_with(files={"stores": {"files_per_batch": 1}})
    feed = job.config.files["stores"]
    land("stores/a [1] 5%+.csv", 'store_id,store_name\n1," The ""Old"", Mill\\ "\n,\n')
    land(
        "stores/later/b.csv.gz",
        '\N{BYTE ORDER MARK}Store_Id , store_name\r\n2,"Hall\nUnit 4"\r\n',
    )
    land("stores/nothing.csv", "")
    assert [job.load_files(feed), job.load_files(feed)] == [3, 0]
    land("stores/c.csv", "store_id,store_name\n3,007\n")
    job.load_files(feed)
    bronze_df = job.warehouse.read(feed.bronze_table).filter(
        "_ingestion_timestamp IS NOT NULL AND _rescued IS NULL"
    )
    assert_same_rows(
        bronze_df.selectExpr(
            "store_id", "store_name", "substring_index(_source_file, '/', -1)"
        ),
        [
            (1, ' The "Old", Mill\\ ', "a [1] 5%+.csv"),
            (None, None, "a [1] 5%+.csv"),
            (2, "Hall\nUnit 4", "b.csv.gz"),
            (3, "007", "c.csv"),
        ],
    )
    assert get_logged_runs(job) == [("SUCCESS", 3), ("SUCCESS", 0), ("SUCCESS", 1)]


def test_loads_restored_file_regardless_of_modification_time(job_with, land):
    job = job_with()
    feed = job.config.files["calendar"]
    land("calendar/new.csv", "a\n1\n")
    job.load_files(feed)
    old_file_times = (365 * 24 * 3600,) * 2
    os.utime(land("calendar/restored.csv", "\n\na\n2\n3\n"), old_file_times)
    assert [job.load_files(feed), job.load_files(feed)] == [2, 0]
    assert_same_rows(job.warehouse.read(feed.bronze_table).select("a"), zip([1, 2, 3]))


def test_header_drift_does_not_misalign_columns(job_with, land):
    job = job_with()
    feed = job.config.files["calendar"]
    land("calendar/1.csv", "a,b\n1,2\n")
    job.load_files(feed)
    for name, text in {
        "2": "b,a\n4,3\n",
        "3": "a,new.day,b\n5,2024-02-29,6\n",
        "4": "b\n8\n",
    }.items():
        land(f"calendar/{name}.csv", text)
    job.load_files(feed)
    assert_same_rows(
        job.rows_with_drift(feed).select(
            "a", "b", "`new.day`", "added_columns", "missing_columns", "reordered"
        ),
        [
            (1, 2, None, None, None, None),
            (3, 4, None, [], [], True),
            (5, 6, date(2024, 2, 29), ["new.day"], [], False),
            (None, 8, None, [], ["a"], False),
        ],
    )


def test_strict_feed_rejects_header_drift_until_policy_is_relaxed(job_with, land):
    strict_job = job_with(files={"calendar": {"on_drift": "fail"}})
    land("calendar/1.csv", "a,b\n1,2\n")
    strict_job.load_files(strict_job.config.files["calendar"])
    land("calendar/2.csv", "b,a\n4,3\n")
    with pytest.raises(HeaderDriftError):
        strict_job.load_files(strict_job.config.files["calendar"])
    permissive_job = job_with()
    permissive_job.load_files(permissive_job.config.files["calendar"])
    assert get_logged_runs(strict_job) == [
        ("SUCCESS", 1),
        ("FAILED", 0),
        ("SUCCESS", 1),
    ]
    failure = strict_job.log.read().filter("execution_status = 'FAILED'").first()
    assert "2.csv" in failure.error_message and "Traceback" in failure.stack_trace


def test_rejects_headerless_file_until_resent_with_header(job_with, land):
    job = job_with()
    feed = job.config.files["calendar"]
    land("calendar/1.csv", "a,b\n1,2\n")
    job.load_files(feed)
    land("calendar/2.csv", "3,4\n5,6\n")
    with pytest.raises(HeaderDriftError):
        job.load_files(feed)
    land("calendar/2.csv", "a,b\n3,4\n5,6\n")
    assert job.load_files(feed) == 2 and job.remembered_schema(feed).names == ["a", "b"]


def test_rescues_values_and_rows_that_violate_stored_schema(job_with, land):
    job = job_with()
    feed = job.config.files["calendar"]
    land("calendar/1.csv", "a,b\n1,2\n")
    job.load_files(feed)
    land("calendar/2.csv", "a,b\n3,four\n5,6,7\n")
    job.load_files(feed)
    assert_same_rows(
        explode_rescued_data(job.warehouse.read(feed.bronze_table)).select(
            *FINDING_COLUMNS, "a", "b"
        ),
        [("type_mismatch", "b", "four", 3, None), ("ragged_line", None, "5,6,7", 5, 6)],
    )
    assert_same_rows(
        job.log.read().select("records_processed", "records_failed"), [(1, 0), (2, 2)]
    )


def test_rescue_mode_preserves_schema_and_captures_nonconforming_data(job_with, land):
    job = job_with(
        files={
            "calendar": {
                "on_drift": "rescue",
                "multiline": False,
                "types": "a bigint, b string",
            }
        }
    )
    feed = job.config.files["calendar"]
    lines = [
        "",
        "b,a,B,a",
        '12" pizza,+7,,',
        '"x,""y""", 7,"",8',
        "b,a,B,a",
        '"x"y,1,,',
        " ",
        "",
        "x,1,,,",
    ]
    land("calendar/1.csv", "\n".join(lines))
    land("calendar/2.csv", 'a,"b\n1,x\n')
    land("calendar/3.csv", "a\n9223372036854775808\n")
    assert [job.load_files(feed), job.load_files(feed)] == [8, 0]
    malformed_rows = [
        ("ragged_line", None, line, None, None)
        for line in ('"x"y,1,,', " ", "x,1,,,", "1,x")
    ]
    assert_same_rows(
        explode_rescued_data(job.warehouse.read(feed.bronze_table)).select(
            *FINDING_COLUMNS, "a", "b"
        ),
        [
            *malformed_rows,
            ("type_mismatch", "a", " 7", None, 'x,"y"'),
            ("unknown_column", "a", "8", None, 'x,"y"'),
            ("type_mismatch", "a", "a", None, "b"),
            ("unknown_column", "B", "B", None, "b"),
            ("unknown_column", "a", "a", None, "b"),
            ("type_mismatch", "a", "9223372036854775808", None, None),
        ],
    )
    assert job.remembered_schema(feed).names == ["a", "b"]
    assert_same_rows(
        job.log.read().select("records_processed", "records_failed"), [(8, 7), (0, 0)]
    )


def test_schema_is_inferred_from_all_values_and_reused_by_later_loads(job_with, land):
    disabled_feeds = dict.fromkeys(
        ["transactions", "regions", "stores"], {"enabled": False}
    )
    job = job_with(
        files={**disabled_feeds, "calendar": {"files_per_batch": 1}},
        external={"returns": {"enabled": False}},
    )
    header = "whole,huge,real,day,no_day,padded,blank\n"
    land("calendar/1.csv", header + "+1,1,1,2024-02-29,2024-02-29,1,\n")
    land("calendar/2.csv", header + ",9223372036854775808,-1.5e3,,2023-02-29, 1,\n")
    expected_types = [
        "bigint",
        "double",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    profile_df = job.infer_schemas().select("ordinal", "inferred_type", "empty_cells")
    assert_same_rows(
        profile_df, zip(range(1, 8), expected_types, [1, 0, 0, 1, 0, 0, 2], strict=True)
    )
    land("calendar/3.csv", header + "x,,,,,,5\n")
    feed = job.config.files["calendar"]
    assert job.load_files(feed) == 3
    assert [
        dtype for _, dtype in job.warehouse.read(feed.bronze_table).dtypes[:7]
    ] == expected_types


def test_large_files_are_split_unless_multiline(
    spark, job_with, land, session_settings
):
    job = job_with()
    land(
        "transactions/1.csv",
        "product_id,quantity\n" + '1,"a ""b"", c"\n2,12" pizza\n' * 250,
    )
    land("returns/1.csv", "product_id,quantity\n" + "1,20\n" * 2000)
    land("stores/1.csv", "store_id,store_name\n" + '2,"a\nb"\n' * 500)
    with session_settings({"spark.sql.files.maxPartitionBytes": "1000"}):
        for name in ("transactions", "stores"):
            job.load_files(job.config.files[name])
        returns_df = spark.table(job.link_files(job.config.external["returns"]))
        assert (
            returns_df.count() == 2000
            and returns_df.selectExpr("spark_partition_id()").distinct().count() > 4
        )
    transactions_df, stores_df = (
        job.warehouse.read(job.config.files[name].bronze_table)
        for name in ("transactions", "stores")
    )
    assert len(transactions_df.inputFiles()) > 4
    assert_same_rows(
        transactions_df.groupBy("quantity").count(),
        [('a "b", c', 250), ('12" pizza', 250)],
    )
    assert_same_rows(stores_df.groupBy("store_name").count(), [("a\nb", 500)])


def test_external_table_reads_files_in_place_and_rejects_header_mismatch(
    spark, job_with, land
):
    job = job_with()
    text = "product_id,quantity\n1,04\n,\n"
    path = land("returns/2024.csv", text)
    table_name = job.link_files(job.config.external["returns"])
    assert_same_rows(
        spark.sql(f"SELECT * FROM {table_name}"), [(1, "04"), (None, None)]
    )
    assert spark.table(table_name).inputFiles() == [path.as_uri()]
    land("returns/2025.csv", "quantity,product_id\n2,3\n")
    job.link_files(job.config.external["returns"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        spark.table(table_name).collect()
    assert path.read_text() == text


def test_topic_load_resumes_counts_all_batches_and_allows_schema_evolution(
    spark, job_with, tmp_path
):
    job = job_with(broker={"options": {"maxFilesPerTrigger": 1}})
    source = ParquetStreamSource(spark, tmp_path / "orders", topics.MESSAGE_SCHEMA)
    source.deliver([make_message(0, quantity=1), make_message(5, quantity=1)])
    source.deliver([(6, 0, utc_timestamp("2024-03-01"), None, None)])
    for _ in range(2):
        job.load_topic(job.config.topics["orders"])
    source.deliver([make_message(7, quantity=2, order_id="W1")])
    evolved_job = job_with(
        topics={"orders": {"schema": "quantity int, order_id string"}}
    )
    evolved_job.load_topic(evolved_job.config.topics["orders"])
    bronze_df = job.warehouse.read(job.config.topics["orders"].bronze_table).filter(
        "_source = 'topic: orders'"
    )
    assert_same_rows(
        bronze_df.select("record_key", "quantity", "order_id"),
        [("key", 1, None), ("key", 1, None), (None, None, None), ("key", 2, "W1")],
    )
    assert get_logged_runs(job) == [("SUCCESS", 3), ("SUCCESS", 0), ("SUCCESS", 1)]


def test_kafka_options_use_earliest_offsets_and_resolve_secrets(monkeypatch, land):
    monkeypatch.setenv("SHOP_BROKER_USER", "till")
    password_file = land("password", 'not"real\n')
    servers = {"kafka.bootstrap.servers": "broker.example.com:9092"}
    broker = Endpoint(
        "kafka",
        servers,
        user="${env:SHOP_BROKER_USER}",
        password=f"${{file:{password_file}}}",
    )
    options = topics.build_kafka_options(broker, "orders")
    assert redact(options["kafka.sasl.jaas.config"]).endswith(' password="[redacted]";')
    assert options.pop("kafka.sasl.jaas.config").endswith(
        ' required username="till" password="not\\"real";'
    )
    assert options == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "subscribe": "orders",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": 1_000_000,
    }


def test_renamed_kafka_columns_match_archived_message_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert (
        topics.rename_kafka_columns(create_df(spark, schema, [])).dtypes
        == create_df(spark, topics.MESSAGE_SCHEMA, []).dtypes
    )


def test_invalid_utf8_key_is_decoded_with_replacement_character(spark):
    messages_df = create_df(
        spark,
        topics.MESSAGE_SCHEMA,
        [(0, 0, utc_timestamp("2024-03-01"), b"a\xff", b"\xff")],
    )
    decoded_df = topics.decode_messages(messages_df, "quantity int").select(
        "record_key", "quantity"
    )
    assert_same_rows(decoded_df, [("a\N{REPLACEMENT CHARACTER}", None)])


def test_secrets_are_redacted_from_audit_log(job_with, land, monkeypatch):
    monkeypatch.setenv("SHOP_STORE_SECRET", "made-up-secret")
    land("products/all.json", '{"product_id": 1}')
    job = job_with(document_store={"options": {"encoding": "${env:SHOP_STORE_SECRET}"}})
    with pytest.raises(Exception, match="made-up-secret"):
        job.load_collection(job.config.collections["products"])
    failure = job.log.read().first()
    assert "[redacted]" in failure.error_message and "made-up-secret" not in str(
        failure
    )


def test_snapshot_overwrites_rows_and_schema_and_latest_remains_current(job_with, land):
    job = job_with()
    feed = job.config.collections["products"]
    land(
        "products/20240301T000000Z/part.json",
        '{"_id":"a","product_id":1,"name":" é"}\n{"_id":"b","note":""}\n',
    )
    job.load_collection(feed)
    land(
        "products/20240101T000000Z/part.json",
        '{"_id":"a","product_id":1,"gone":true}\n',
    )
    land("products/20240201T000000Z/part.json", "")
    job.load_collection(feed)
    bronze_df = job.warehouse.read(feed.bronze_table)
    assert bronze_df.columns == [
        "name",
        "note",
        "product_id",
        "_ingestion_timestamp",
        "_source_system",
    ]
    lineage = (utc_timestamp("2024-03-01"), feed.label)
    assert_same_rows(bronze_df, [(" é", None, 1, *lineage), (None, "", None, *lineage)])
    first_run, last_run, *backfill_runs = get_logged_runs(job)
    assert [first_run, *sorted(backfill_runs), last_run] == [
        ("SUCCESS", 2),
        ("FAILED", 0),
        ("SUCCESS", 1),
        ("SUCCESS", 2),
    ]


def test_loads_each_export_in_backlog_once(job_with, land):
    job = job_with()
    feed = job.config.collections["products"]
    for day in range(1, 7):
        land(
            f"products/2024-01-0{day}/part.json",
            f'{{"product_id":{day},"field_{day % 2}":1}}',
        )
    for _ in range(2):
        job.load_collection(feed)
    snapshots, last_load = StoredBronze(job.warehouse, job.config).loads("products")
    assert last_load == 6
    assert_same_rows(union_by_name(snapshots).select("product_id"), zip(range(1, 7)))
    assert_same_rows(job.warehouse.read(feed.bronze_table).select("product_id"), [(6,)])


@pytest.mark.parametrize("empty_export", ["part.json", "_SUCCESS"])
def test_empty_snapshot_is_rejected_and_table_is_unchanged(
    job_with, land, empty_export
):
    job = job_with()
    feed = job.config.collections["products"]
    land("products/2024-01-01/part.json", '{"product_id":1}')
    job.load_collection(feed)
    land(f"products/2024-01-02/{empty_export}", "")
    with pytest.raises(EmptyCollectionError):
        job.load_collection(feed)
    assert_same_rows(job.warehouse.read(feed.bronze_table).select("product_id"), [(1,)])
    assert get_logged_runs(job) == [("SUCCESS", 1), ("FAILED", 0)]


@pytest.mark.parametrize("newest", ["", '{"product_id":'])
def test_late_arriving_export_leaves_table_unchanged_when_latest_is_invalid(
    job_with, land, newest
):
    job = job_with()
    feed = job.config.collections["products"]
    land("products/2024-03-01/part.json", '{"product_id":3}')
    job.load_collection(feed)
    before = job.warehouse.current(feed.bronze_table)
    land("products/2024-01-01/part.json", '{"product_id":1,"gone":true}')
    land("products/2024-04-01/part.json", newest)
    with pytest.raises((EmptyCollectionError, PySparkException, Py4JJavaError)):
        job.load_collection(feed)
    assert job.warehouse.current(feed.bronze_table) == before
    assert get_logged_runs(job) == [("SUCCESS", 1), ("FAILED", 0)]


def test_live_collection_is_read_via_connector_and_rejected_when_empty(
    spark, job_with, monkeypatch
):
    class FakeDocumentReader(DataSourceReader):
        def __init__(self, options):
            self.rows = (
                [("a1", options["token"])]
                if options["collection"] == "products"
                else []
            )

        def read(self, partition):
            yield from self.rows

    class StandInStore(DataSource):
        def schema(self):
            return "_id string, token string"

        def reader(self, schema):
            return FakeDocumentReader(self.options)

    spark.dataSource.register(StandInStore)
    monkeypatch.setenv("SHOP_STORE_SECRET", "made-up-secret")
    job = job_with(
        document_store={
            "format": "StandInStore",
            "options": {"token": "${env:SHOP_STORE_SECRET}"},
        }
    )
    feed = job.config.collections["products"]
    assert job.load_collection(feed) == 1
    bronze_df = job.warehouse.read(feed.bronze_table).drop("_ingestion_timestamp")
    assert_same_rows(bronze_df, [("made-up-secret", feed.label)])
    with pytest.raises(EmptyCollectionError):
        job.load_collection(job.config.collections["customers"])
