import hashlib
import io
import struct
from datetime import UTC, datetime

import pytest
import zstandard

from gridwright.llm import queries, warc
from gridwright.llm.seekable import BundleWriter, open_bundle
from gridwright.llm.warc_records import parse_record
from gridwright.plans.shaping import create_local_table
from tests.helpers import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import table_rows, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def expected_inventory(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    min_id_by_payload = dict(
        (payload, n)
        for n, payload in sorted(
            (p for p in payloads if p[0] is not None), reverse=True
        )
    )
    for page_id, payload in payloads:
        refers_to = (
            min_id_by_payload[payload]
            if len(payload) >= 100 and min_id_by_payload[payload] != page_id
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), record_type, refers_to


def test_edge_case_pages_round_trip(spark, any_size, tmp_path):
    # The second HTML payload mimics a WARC record, and the URLs attempt header injection.
    htmls = [
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 4,
        "x" * 99,
        None,
        "",
        "big " * 300_000,
    ]
    pages = [
        (n, f"http://a.example/{n}\r\nWARC-Type: x" if n % 2 else None, htmls[n % 6])
        for n in range(40, 0, -1)
    ]
    pages += [(None, None, htmls[0]), pages[-1], pages[-7]]
    archive_dir = str(tmp_path / "an archive")
    index = warc.write_archive(
        with_conflicting_columns(create_local_table(spark, pages, PAGE_SCHEMA)),
        archive_dir,
        frame_bytes=2000,
    )
    records = warc.read_records(index, archive_dir)
    assert_same_rows(
        warc.summarize_records(records).collect(), list(expected_inventory(pages))
    )
    for row in records.filter("record_type = 'response'").collect():
        assert row.payload.decode() == (htmls[row.page_id % 6] or "")


def test_read_pages_resolves_revisits_to_response_html(spark, any_size, tmp_path):
    htmls = ["hot " * 2000, "hot " * 2000, "é" * 50, "short", ""]
    pages = [
        (n, f"http://a.example/{n}" if n % 2 else None, htmls[n % 5])
        for n in range(120)
    ]
    pages += [pages[0], pages[5], (None, None, htmls[2])]
    index = warc.write_archive(
        create_local_table(spark, pages, PAGE_SCHEMA), str(tmp_path), frame_bytes=2000
    )
    assert_same_rows(warc.read_pages(index, str(tmp_path)).collect(), pages)
    assert (
        collect_sorted_tuples(
            warc.read_pages(index.filter("page_id IN (101, 102, 103)"), str(tmp_path))
        )
        == pages[101:104]
    )


def test_bundles_are_valid_zstandard_and_support_random_access(spark, tmp_path):
    pages = create_local_table(
        spark,
        [(n, f"http://a.example/{n}", f"<p>{n}</p>" * 30) for n in range(200)],
        PAGE_SCHEMA,
    )
    options = {
        "captured": datetime(2020, 1, 2, tzinfo=UTC),
        "frame_bytes": 4000,
        "bundle_bytes": 50_000,
    }
    index = warc.write_archive(pages.coalesce(1), str(tmp_path), **options)
    files = list((tmp_path / "bundles").iterdir())
    page_ids = []
    assert len(files) == 3 and all(file.name.endswith(".warc.zst") for file in files)
    for file in files:
        stream = zstandard.ZstdDecompressor().stream_reader(
            io.BytesIO(file.read_bytes()), read_across_frames=True
        )
        data, offset = stream.readall(), 0
        assert (
            data.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2020-01-02T00:00:00Z\r\n" in data
        )
        while offset < len(data):
            record, offset = parse_record(data, offset)
            page_ids.append(record["page_id"])
    assert sorted(page_ids) == list(range(200))

    # Corrupt the first frame of every bundle. Records in other frames must remain readable.
    for file in files:
        file.write_bytes(bytes(40) + file.read_bytes()[40:])
    intact_index = index.filter("frame > 0 AND offset > 0")
    assert (
        collect_sorted_tuples(
            warc.read_records(intact_index, str(tmp_path)), "record_id"
        )
        == collect_sorted_tuples(intact_index, "record_id")
        != []
    )


def test_seek_table_matches_spec_and_save_is_idempotent(tmp_path):
    def write_bundle():
        writer = BundleWriter(frame_bytes=5, level=3)
        assert [writer.add(record) for record in (b"abc", b"def", b"g")] == [
            (0, 0),
            (0, 3),
            (1, 0),
        ]
        return writer.save(str(tmp_path), ".zst")

    name = write_bundle()
    assert write_bundle() == name and [file.name for file in tmp_path.iterdir()] == [
        name
    ]
    content = (tmp_path / name).read_bytes()
    (
        magic,
        size,
        compressed_size_0,
        raw_size_0,
        compressed_size_1,
        raw_size_1,
        *footer,
    ) = struct.unpack("<6IIBI", content[-33:])
    assert (magic, size, raw_size_0, raw_size_1, footer) == (
        0x184D2A5E,
        25,
        6,
        1,
        [2, 0, 0x8F92EAB1],
    )
    assert compressed_size_0 + compressed_size_1 + 33 == len(content)

    (tmp_path / "cut.zst").write_bytes(content[:-1])
    with pytest.raises(ValueError, match="seek table"), open_bundle(
        str(tmp_path), "cut.zst"
    ):
        pass


def test_query_matches_expected_inventory(spark, corpus_dir):
    pages = [tuple(page.values()) for page in table_rows(corpus_dir, "pages")]
    assert_same_rows(
        queries.archived_pages(spark, corpus_dir).collect(),
        list(expected_inventory(pages)),
    )
