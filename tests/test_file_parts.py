"""Tests that splitting a file preserves its contents regardless of the split boundaries."""

import io
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from chargelens.sources.file_parts import split_file
from tests.support import plain

PART_SIZES = st.integers(1, 80)
TEXTS = st.text('a,"]}\\\né🩸 ', max_size=12)
CHARGES = st.fixed_dictionaries(
    {"gross_charge": st.floats(0, 1e30) | st.integers(0, 10**25) | TEXTS}
)
ITEMS = st.fixed_dictionaries(
    {
        "description": TEXTS,
        "standard_charges": st.none() | st.lists(CHARGES, max_size=2),
    }
)


def split_into_parts(content, file_format, part_bytes):
    stream = io.BytesIO(content)
    return [part.read(stream) for part in split_file(stream, file_format, part_bytes)]


@st.composite
def json_files(draw):
    """Generate JSON documents that are either valid or mutated by deleting or inserting bytes."""
    entries = [
        ("standard_charge_information", draw(st.lists(ITEMS, max_size=6))),
        ("hospital_name", draw(TEXTS)),
    ]
    entries += [("version", draw(st.integers())), ("other", [draw(TEXTS)])]
    dump_options = {
        "indent": draw(st.sampled_from([None, 1])),
        "ensure_ascii": draw(st.booleans()),
    }
    content = json.dumps(dict(draw(st.permutations(entries))), **dump_options).encode()
    if draw(st.booleans()):
        offset = draw(st.integers(1, len(content)))
        inserted_bytes = draw(
            st.sampled_from(
                [b"", b",", b":", b"[", b"]", b"{", b"}", b"][", b'"', b"\\", b"\xff"]
            )
        )
        content = (
            content[:offset]
            + inserted_bytes
            + content[offset + draw(st.sampled_from([0, 1, 9999])) :]
        )
    return draw(st.sampled_from([b"", b"\xef\xbb\xbf", b" \n"])) + content


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text('ab,"\n\ré', max_size=120).map(str.encode), PART_SIZES)
def test_csv_parts_repeat_header_rows_and_partition_records(content, part_bytes):
    expected = plain.parse_csv_records(content)
    parts = [
        plain.parse_csv_records(part)
        for part in split_into_parts(content, "csv", part_bytes)
    ]
    assert parts and all(part[:3] == expected[:3] for part in parts)
    assert [record for part in parts for record in part[3:]] == expected[3:]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(json_files(), PART_SIZES)
def test_json_file_is_readable_iff_all_parts_are_readable(content, part_bytes):
    expected = plain.read(content)
    parsed_parts = [
        plain.read(part) for part in split_into_parts(content, "json", part_bytes)
    ]
    assert all(parsed.readable for parsed in parsed_parts) == expected.readable
    if expected.readable:
        assert [
            record for parsed in parsed_parts for record in parsed.records
        ] == expected.records
        assert all(parsed.metadata == expected.metadata for parsed in parsed_parts)
        for part, parsed in zip(
            split_file(io.BytesIO(content), "json", part_bytes), parsed_parts
        ):
            assert (
                expected.items[part.items_before :][: len(parsed.items)] == parsed.items
            )


def test_part_sizes_are_close_to_target():
    json_content = json.dumps(
        {"standard_charge_information": [{"description": "x" * 50}] * 400}
    ).encode()
    for file_format, content in {
        "json": json_content,
        "csv": b"a\nb\nc\n" + b'"x\ny",1\n' * 3000,
    }.items():
        sizes = [len(part) for part in split_into_parts(content, file_format, 1000)]
        assert len(sizes) > 20 and max(sizes) < 1200
