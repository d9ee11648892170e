import base64
import gzip
import hashlib
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    with_conflicting_columns,
)
from tradewatch.llm import queries
from tradewatch.llm.warc_reader import index_pages, read_warc
from tradewatch.llm.warc_writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(payload: bytes) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nNote: folded\r\n line\r\ncontent-length: %d\r\n\r\n"
    return header % len(payload) + payload + b"\r\n\r\n"


def expected_index(rows, min_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    response_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    index = {}
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        is_revisit = response_ids[payload] != page_id and len(payload) >= min_bytes
        type_and_reference = (
            ("revisit", response_ids[payload]) if is_revisit else ("response", None)
        )
        index[page_id] = (page_id, len(payload), digest, *type_and_reference)
    return index


@pytest.mark.parametrize("min_bytes, gzipped", [(0, False), (5, False), (0, True)])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes, gzipped):
    embedded_warc = "\r\n\r\n" + (make_warc_record(b"decoy") * 300).decode()
    htmls = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        embedded_warc[:-4],
        generate_text(1, 9000),
        *["hot page"] * 30,
        "a",
    ]
    urls = [
        None,
        "",
        "http://a.example/ x\r\nContent-Length: 1\r\n\r\n",
        "http://ü.example/",
    ]
    rows = [(n - 3, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA), "id", "digest", "payload"
    ).coalesce(2)
    write_warc(
        pages, f"{tmp_path}/an archive", min_revisit_bytes=min_bytes, gzipped=gzipped
    )
    records = read_warc(spark, f"{tmp_path}/an archive", range_bytes=12_000)
    assert collect_by_key(index_pages(records), "page_id") == expected_index(
        rows, min_bytes
    )
    assert (
        records.filter(
            "headers['warc-type'] = 'revisit' AND length(payload) > 0"
        ).count()
        == 0
    )


@pytest.mark.parametrize("gzipped", [False, True])
def test_long_urls_round_trip_without_truncation(spark, tmp_path, gzipped):
    # Build synthetic URLs from hash digits so that they compress poorly.
    paths = [
        hashlib.shake_128(b"path").hexdigest(size) for size in (5, 40_000, 1_700_000, 6)
    ]
    rows = [
        (n, f"http://a.example/{path}", f"page {n}") for n, path in enumerate(paths)
    ]
    write_warc(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(1),
        f"{tmp_path}/out",
        gzipped=gzipped,
    )
    records = read_warc(spark, f"{tmp_path}/out", range_bytes=900_000).selectExpr(
        "bigint(headers['page-id'])",
        "md5(headers['warc-target-uri'])",
        "string(payload)",
    )
    expected = [
        (n, hashlib.md5(url.encode()).hexdigest(), html) for n, url, html in rows
    ]
    assert sorted(records.collect()) == expected


@pytest.mark.parametrize("wrap", [bytes, gzip.compress])
def test_unterminated_header_is_flagged_as_corrupt(spark, tmp_path, wrap):
    # This synthetic file is intentionally corrupt.
    (tmp_path / "endless").write_bytes(wrap(b"WARC/1.1\r\nNote: " + b"x" * 3_000_000))
    records = read_warc(spark, str(tmp_path), range_bytes=1_600_000)
    assert records.select("offset", "damaged").collect() == [(0, True)]


@pytest.mark.parametrize("count", [0, 20])
def test_gzipped_archives_decompress_to_plain_archives(spark, tmp_path, count):
    rows = [(n, "http://a.example/", generate_text(n % 15, 200)) for n in range(count)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2)
    warc_date = datetime(2025, 3, 1, tzinfo=UTC)
    write_warc(pages, f"{tmp_path}/plain", warc_date)
    write_warc(pages, f"{tmp_path}/packed", warc_date, gzipped=True)
    plain, compressed = (
        b"".join(file.read_bytes() for file in sorted(tmp_path.glob(pattern)))
        for pattern in ("plain/part-*", "packed/*.warc.gz")
    )
    assert gzip.decompress(compressed) == plain
    assert [file.name for file in tmp_path.glob("packed/_*")] == ["_SUCCESS"]
    with pytest.raises(FileExistsError):
        write_warc(pages, f"{tmp_path}/packed", gzipped=True)


@pytest.mark.parametrize(
    "wrap", [bytes, lambda data: gzip.compress(data, compresslevel=0)]
)
def test_ignores_records_embedded_in_payloads(spark, tmp_path, wrap):
    embedded = wrap(make_warc_record(b"decoy")) * 12
    payloads = [
        b"",
        embedded,
        b"x",
        embedded[:-4],
        make_warc_record(embedded),
        b"WARC/1.1\r\n" * 40,
        *[b"y"] * 30,
    ]
    serialized = [wrap(make_warc_record(payload)) for payload in payloads]
    (tmp_path / "made-up.warc").write_bytes(b"".join(serialized))
    actual = sorted(read_warc(spark, str(tmp_path), range_bytes=500).collect())
    assert [bytes(row.payload) for row in actual] == payloads
    assert [row.offset for row in actual] == [0, *accumulate(map(len, serialized[:-1]))]
    assert actual[0].headers["note"] == "folded line"


def test_reports_corruption_at_first_invalid_record_offset(spark, tmp_path):
    # These files are intentionally corrupt.
    valid_record = make_warc_record(b"z" * 300)
    files = {
        "cut": valid_record * 2 + valid_record[:-9],
        "gap": valid_record + b"??\r\n\r\n" + valid_record,
    }
    files |= {"no": b"text", "nil": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = read_warc(spark, str(tmp_path), range_bytes=350)
    actual = [
        (r.file.rsplit("/")[-1], r.offset / len(valid_record), r.damaged)
        for r in records.collect()
    ]
    assert sorted(actual) == [
        *(("cut", 0, False), ("cut", 1, False), ("cut", 2, True)),
        *(("gap", 0, False), ("gap", 1, True), ("no", 0, True)),
    ]
    with pytest.raises(Exception, match="is damaged at byte"):
        index_pages(records)


@pytest.mark.parametrize("page_ids", [[], [None, 1, 1, 2, 2]])
def test_handles_null_ids_duplicate_rows_and_empty_input(spark, tmp_path, page_ids):
    write_warc(
        spark.createDataFrame([(n, "u", "x") for n in page_ids], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    actual = (
        index_pages(read_warc(spark, f"{tmp_path}/out")).orderBy("page_id").collect()
    )
    expected = [(n, 2 if n == 1 else None) for n in page_ids]
    assert [(row.page_id, row.refers_to) for row in actual] == expected


def test_query_archives_sample_data(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "pages").collect()
    assert collect_by_key(
        queries.archived_pages(spark, sample_dir), "page_id"
    ) == expected_index(rows)
