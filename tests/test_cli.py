import json
import os

from blobcatalog import cli
from conftest import data_dir


def test_cli_jobs_write_new_outputs_and_print_counters(spark, tmp_path, capsys):
    d = data_dir("sf0.01")
    ck = str(spark.conf.get("spark.checkpoint.dir"))
    images = os.path.join(d, "images.parquet")
    objects = os.path.join(d, "bucket_objects.parquet")
    out = str(tmp_path)
    cli.main(["--checkpoint-dir", ck, "index-build", "--catalog", images,
              "--existing", os.path.join(d, "ads_index.parquet"), "--out", f"{out}/idx"])
    cli.main(["--checkpoint-dir", ck, "export", "--catalog", images, "--objects", objects, "--out", f"{out}/tsv"])
    cli.main(["--checkpoint-dir", ck, "audit", "--catalog", images, "--start", "1", "--stop", "5"])
    cli.main(["--checkpoint-dir", ck, "apply-log", "--catalog", images, "--log", os.path.join(d, "cell_puts.parquet"),
              "--out", f"{out}/applied", "--quarantine", f"{out}/q"])
    printed = [json.loads(line) for line in capsys.readouterr().out.strip().splitlines()]
    assert printed[0]["write"]["pairs_written"] > 0
    assert printed[1]["fetch"]["objects_fetched"] == spark.read.text(f"{out}/tsv").count()
    a = printed[2]["audit"]
    assert a["image_exists"] + a["recoverable"] + a["no_location"] == a["attempts"]
    assert printed[3]["write"]["rows_written"] == spark.read.parquet(f"{out}/applied").count()
    assert printed[3]["quarantine"]["bad_size"] == spark.read.parquet(f"{out}/q").count()


def test_counters_frame_lists_every_stage(spark, tmp_path):
    from blobcatalog.plans import ad_index

    images = spark.read.parquet(os.path.join(data_dir("odd"), "images.parquet"))
    run = ad_index.run_index_build(images, None, str(tmp_path / "idx"))
    frame = {(r.stage, r.counter): r.n for r in run.counters_frame(spark).collect()}
    assert frame[("scan", "attempts")] == frame[("scan", "ads_id_exists")] + frame[("scan", "ads_id_missing")]
    assert frame[("write", "pairs_written")] == frame[("scan", "ads_id_exists")]
