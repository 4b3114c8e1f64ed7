"""The feature stream over arriving files equals the batch job, across restarts and replays."""

import os

import pyarrow.parquet as pq

from sendwise.operators import prepare
from sendwise.sources.contact_log import read_contact_log
from sendwise.streaming.feature_stream import read_stream_output, run_feature_stream


def _split_log(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def test_stream_survives_restart_and_replay(spark, sf001, scratch):
    staged = f"{scratch}/staged"
    source = f"{scratch}/source"
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_log(f"{sf001}/contact_log.parquet", staged, 3)
    out, state = f"{scratch}/out", f"{scratch}/state"

    os.link(files[0], f"{source}/{os.path.basename(files[0])}")
    first = run_feature_stream(spark, source, out, state).count()
    assert first > 0

    for f in files[1:]:
        os.link(f, f"{source}/{os.path.basename(f)}")
    run_feature_stream(spark, source, out, state)

    commits = sorted(int(x) for x in os.listdir(f"{state}/commits") if x.isdigit())
    # Drop the last commit record, as a crash between writing rows and committing would.
    os.remove(f"{state}/commits/{commits[-1]}")
    crc = f"{state}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    run_feature_stream(spark, source, out, state)

    expected = prepare.feature_table(read_contact_log(spark, staged, with_ids=True))
    got = read_stream_output(spark, out)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert expected.exceptAll(got).count() == 0


def test_files_may_arrive_out_of_name_order(spark, sf001, scratch):
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    os.makedirs(staged)
    os.makedirs(source)
    files = _split_log(f"{sf001}/contact_log.parquet", staged, 3)
    out, state = f"{scratch}/out", f"{scratch}/state"
    for f in (files[2], files[0], files[1]):
        os.link(f, f"{source}/{os.path.basename(f)}")
        got = run_feature_stream(spark, source, out, state)
    expected = prepare.feature_table(read_contact_log(spark, staged, with_ids=True))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_waiting_files_share_a_batch(spark, sf001, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    _split_log(f"{sf001}/contact_log.parquet", source, 3)
    got = run_feature_stream(spark, source, f"{scratch}/out", f"{scratch}/state")
    expected = prepare.feature_table(read_contact_log(spark, source, with_ids=True))
    assert got.exceptAll(expected).count() == 0
    assert got.count() == expected.count()
    assert [x for x in os.listdir(f"{scratch}/state/commits") if x.isdigit()] == ["0"]
