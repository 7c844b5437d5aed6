"""Tests for WARC reading and writing, using synthetic and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from skyledger.llm import warc
from skyledger.llm.warc_format import (
    CorruptRange,
    WarcRecord,
    build_record,
    recover_records,
)
from tests.llm.support import generate_text, table, with_conflicting_columns

WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2025-01-01",
}
CONTENT_BLOCKS = [
    generate_text(seed).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for seed in range(6)
]


@pytest.fixture(params=[bytes, gzip.compress], ids=["plain", "gzip"])
def members(request):
    return [
        request.param(build_record(WARC_HEADERS, block)) for block in CONTENT_BLOCKS
    ]


def read(archive):
    entries = list(recover_records(archive))
    assert [e.start for e in entries] + [len(archive)] == [0] + [e.end for e in entries]
    blocks = [entry.block for entry in entries if isinstance(entry, WarcRecord)]
    return blocks, [
        (entry.start, entry.end) for entry in entries if isinstance(entry, CorruptRange)
    ]


def test_valid_archive_has_no_corrupt_ranges(members):
    assert read(b"".join(members)) == (CONTENT_BLOCKS, [])
    assert read(b"") == ([], [])


@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[:-60] + bytes([member[-60] ^ 1]) + member[-59:],
        lambda member: member[: len(member) // 2],
        lambda member: member[5:],
        lambda member: bytes(len(member)),
    ],
    ids=["flipped", "cut", "headless", "zeroed"],
)
@pytest.mark.parametrize("victim", [0, 2, 5])
def test_quarantines_only_the_corrupt_record(members, damage, victim):
    members[victim] = damage(members[victim])
    start = sum(map(len, members[:victim]))
    blocks, corrupt_ranges = read(b"".join(members))
    assert blocks == CONTENT_BLOCKS[:victim] + CONTENT_BLOCKS[victim + 1 :]
    assert corrupt_ranges == [(start, start + len(members[victim]))]


def test_random_corruption_never_drops_intact_records_or_adds_spurious_ones(members):
    for seed in range(200):
        rng = random.Random(seed)
        corrupted = list(members)
        corrupt_indices = rng.sample(range(len(members)), 2)
        for index in corrupt_indices:
            offset = rng.randrange(len(members[index]))
            suffix = members[index][offset + rng.randrange(40) :]
            corrupted[index] = (
                members[index][:offset] + rng.randbytes(rng.randrange(40)) + suffix
            )
        blocks, _ = read(b"".join(corrupted))
        assert (
            {b for i, b in enumerate(CONTENT_BLOCKS) if i not in corrupt_indices}
            <= set(blocks)
            <= set(CONTENT_BLOCKS)
        )


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:x:2>\r\nWARC-Date: 2020\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Length: 4\r\n\r\nbody\r\n\r\n"
    ) % digest
    first, second = recover_records(gzip.compress(record * 2))
    assert (first.fields["note"], second.payload) == ("folded line", b"body")
    assert (
        next(recover_records(record.replace(b"body", b"bodY"))).reason == "wrong digest"
    )
    assert (
        next(recover_records(gzip.compress(record), max_member_bytes=50)).reason
        == "oversized member"
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    threshold_html = "é" * 50
    short_html = "x" * 99
    large_html = "y" * 17_000_000
    pages = [
        (3, "http://a/\r\nWARC-Type: forged", threshold_html),
        (3, "http://a/", threshold_html),
        (4, None, threshold_html),
        (None, "", threshold_html),
        (5, "http://b/", short_html),
        (6, "http://b/", short_html),
        (7, "http://c/", None),
        (8, "http://d/", large_html),
    ]
    path = str(tmp_path / "archives")
    warc.write_archives(
        with_conflicting_columns(table(spark, "pages", pages), "digest", "payload"),
        path,
    )
    for archive in Path(path).glob("part*"):
        assert archive.name.endswith(".warc.gz")
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_reference = ("revisit", 3) if page_id == 4 else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    index = warc.build_page_index(warc.read_archives(spark, path)).collect()
    assert sorted(map(tuple, index), key=repr) == sorted(
        (build_expected_row(*p) for p in pages), key=repr
    )


def test_corrupt_response_is_quarantined_and_leaves_its_revisit_unresolved(
    spark, tmp_path
):
    pages = [(page_id, "http://a/", generate_text(page_id % 2)) for page_id in range(4)]
    warc.write_archives(
        table(spark, "pages", pages).coalesce(1), str(tmp_path / "sound")
    )
    (archive,) = (tmp_path / "sound").glob("part*")
    (tmp_path / "cut.warc.gz").write_bytes(archive.read_bytes()[10:])

    entries_df = warc.read_archives(spark, str(tmp_path / "cut.warc.gz"))
    (corrupt_range,) = warc.get_quarantined_ranges(entries_df).collect()
    assert corrupt_range[1:] == (
        0,
        next(recover_records(archive.read_bytes())).end - 10,
        "no version line",
    )
    index = (
        warc.build_page_index(entries_df)
        .select("page_id", "record_type", "refers_to")
        .collect()
    )
    assert sorted(index) == [
        (1, "response", None),
        (2, "revisit", None),
        (3, "revisit", 1),
    ]
