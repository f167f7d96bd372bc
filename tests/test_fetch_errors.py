"""Fetch errors of stores reached by URI, and the import that reports them."""

import errno

import pytest

from blobcatalog.operators.fetch import STATUSES, error_status, fetch_from_uri, open_uri
from blobcatalog.plans.store_sync import run_uri_import


@pytest.mark.parametrize("error, reading, status", [
    (OSError("When getting information for key 'a' in bucket 'b': AWS Error ACCESS_DENIED during HeadObject operation"), False, "service_error"),
    (OSError("When reading information for key 'a': AWS Error NETWORK_CONNECTION during HeadObject operation: curlCode: 28, Timeout was reached"), False, "client_error"),
    (OSError("AWS Error NETWORK_CONNECTION during GetObject operation"), True, "client_error"),
    (OSError(errno.EIO, "Input/output error"), True, "read_error"), (FileNotFoundError("gone"), False, "service_error"),
    (PermissionError("no"), False, "service_error"), (ConnectionResetError("reset"), True, "client_error"), (TimeoutError(), False, "client_error"),
])
def test_errors_have_a_class(error, reading, status):
    assert error_status(error, reading) == status


class Flaky:
    """A made-up store: each fetch of 'slow' fails twice, and 'never' isn't reached."""

    def __init__(self, store):
        self.store, self.tries = store, 0

    def get_file_info(self, path):
        self.tries += path.endswith("slow")
        if path.endswith("never") or path.endswith("slow") and self.tries < 3:
            raise ConnectionError
        return self.store.get_file_info(path)

    def open_input_file(self, path):
        return self.store.open_input_file(path)


def open_flaky(root):
    store, base = open_uri(root)
    return Flaky(store), base


def test_stores_are_tried_again(spark, tmp_path):
    (tmp_path / "slow").write_bytes(b"x")
    (tmp_path / "empty").write_bytes(b"")
    rows = spark.createDataFrame([("slow",), ("never",), ("empty",), ("gone",)], "object_key string")

    def statuses(**options):
        return {r.object_key: r.status for r in fetch_from_uri(rows, f"file://{tmp_path}", open_store=open_flaky, wait_seconds=0.001, **options).collect()}

    assert statuses() == {"slow": "ok", "never": "client_error", "empty": "zero_bytes", "gone": "service_error"}
    assert statuses(retries=1)["slow"] == "client_error"


def test_failed_fetches_leave_rows_alone_and_are_counted(spark, tmp_path):
    (tmp_path / "store").mkdir()
    for name, content in (("slow", b"new"), ("empty", b"")):
        (tmp_path / "store" / name).write_bytes(content)
    # Made-up rows: two share an object, one has no cell at all, and one a location without a slash.
    places = {"1": "b/slow", "2": "b/slow", "3": "b/never", "4": "b/empty", "5": "b/gone", "6": "slow", "7": None}
    images = spark.createDataFrame([(k, b"older", v, None, None, None, None) for k, v in places.items()],
                                   "row_key string, image_orig binary, meta_location string, meta_mimetype string, meta_ads_id string, meta_type string, meta_size bigint")
    run, report = run_uri_import(images, f"file://{tmp_path}/store", str(tmp_path / "out"), open_store=open_flaky, wait_seconds=0.001)
    assert sorted(map(tuple, report.collect())) == [
        ("1", "slow", "ok", 3), ("2", "slow", "ok", 3), ("3", "never", "client_error", 5), ("4", "empty", "zero_bytes", 0), ("5", "gone", "service_error", 5)]
    stored = {r.row_key: bytes(r.image_orig) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert stored == {"1": b"new", "2": b"new", "3": b"older", "4": b"", "5": b"older", "6": b"older", "7": b"older"}
    assert run.counters["import"] == {"attempts": 6, "fetches": 5, "objects_fetched": 3, "rows_written": 7,
                                      **dict.fromkeys(STATUSES, 0), "ok": 2, "zero_bytes": 1, "service_error": 1, "client_error": 1}
