"""Every credential here is made up for the tests."""

import base64
import bz2
import gzip
import html
import json
import lzma
import re
import zlib
from functools import partial
from urllib.parse import quote

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from gridposition.llm import queries, secret_scan
from gridposition.llm.encoded_layers import DecodedLayer
from gridposition.llm.secret_scan import (
    Finding,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    sha256,
    read_table_rows,
    make_documents_df_with_ids,
)

SECRET = "token=madeup99"
KEY = "AKIA" + "MADEUP00" * 2


def base64_encode(content):
    return base64.b64encode(
        content if isinstance(content, bytes) else content.encode()
    ).decode()


def percent_encode(text):
    return "".join(f"%{byte:02X}" for byte in text.encode())


def reference_secret_matches(text, whole=False):
    """Each pattern's matches without a length, and then those that are long enough."""
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    found = [
        *(
            ("assign", m)
            for m in re.finditer(assign + "([a-z0-9+/_.=-]+)", text)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    spans = (
        (kind, *match.span(0 if whole else match.lastindex or 0))
        for kind, match in found
    )
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    "abc12",
    "AKIA",
    "ZZ09ZZ09",
    "0f" * 6,
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*FRAGMENTS, "🙂", "\n", "%3D", "%ff", "\\ud800", "&#99999999;"]
        )
    )
)
def test_plain_findings_follow_the_patterns_and_all_spans_lie_in_the_text(parts):
    text = "".join(parts)
    findings = find_secrets(text)
    assert [
        one[:3] for one in findings if not one.encodings
    ] == reference_secret_matches(text)
    assert all(0 <= one.start < one.end <= len(text) for one in findings)


@pytest.mark.parametrize(
    ("hidden", "encodings"),
    [
        (percent_encode(KEY), ("url",)),
        (quote(quote(percent_encode(KEY))), ("url", "url", "url")),
        (f"\\u0041&#75;{KEY[2:-1]}\\x30", ("unicode",)),
        (f"\\u{{41}}{KEY[1:]}", ("unicode",)),
        (f"\uff21K\u200b{KEY[2:]}", ("unicode",)),
        (base64_encode(KEY), ("base64",)),
        (base64_encode(KEY.encode("utf-16-be")), ("base64", "wide")),
        (
            base64_encode(base64_encode(percent_encode(KEY))),
            ("base64", "base64", "url"),
        ),
        (base64_encode(gzip.compress(KEY.encode(), mtime=0)), ("base64", "gzip")),
        (
            base64_encode(zlib.compress(bz2.compress(KEY.encode()))),
            ("base64", "zlib", "bzip2"),
        ),
        (base64_encode(lzma.compress(f"{KEY} {'x' * 999}".encode())), ("base64", "xz")),
        (
            base64_encode(zstandard.compress(zlib.compress(KEY.encode()))),
            ("base64", "zstd", "zlib"),
        ),
    ],
)
def test_nested_layers_map_back_to_the_code_points_that_hide_them(hidden, encodings):
    found = find_secrets(f"é🙂\nsee {hidden} here")
    assert found == [Finding("access", 7, 7 + len(hidden), encodings)]


def test_only_the_digits_that_hold_a_secret_are_marked():
    text = "https://example.com/x/" + base64_encode(f"{'é' * 30}{KEY}! {'filler ' * 9}")
    (finding,) = find_secrets(text)
    assert base64.b64decode(text[finding.start : finding.end]) == f"{KEY}!".encode()


def test_a_secret_split_over_the_lines_of_a_mail_attachment():
    text = base64.encodebytes(f"{'.' * 50}{KEY} {'.' * 90}".encode()).decode()
    (finding,) = find_secrets(text)
    assert finding.encodings == ("wrapped", "base64")
    assert KEY.encode() in base64.b64decode(text[finding.start : finding.end])


@pytest.mark.parametrize("wrap", [json.dumps, html.escape])
@pytest.mark.parametrize("depth", [1, 3])
def test_settings_that_are_quoted_in_json_or_html(wrap, depth):
    text = '{"password": "madeup99"}'
    for _ in range(depth):
        text = wrap(text)
    (finding,) = find_secrets(text)
    assert (text[finding.start : finding.end], len(finding.encodings)) == (
        "madeup99",
        depth,
    )


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-le", "utf-16-be", "utf-32"])
def test_a_command_encoded_in_wide_characters(encoding):
    text = "run -EncodedCommand " + base64_encode(f"${SECRET}; start".encode(encoding))
    (finding,) = find_secrets(text)
    assert b"madeup99" in base64.b64decode(text[finding.start : finding.end]).replace(
        b"\0", b""
    )


COMPRESSORS = [
    partial(gzip.compress, mtime=0),
    zlib.compress,
    zstandard.compress,
    bz2.compress,
    lzma.compress,
]


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_a_later_stream_behind_a_path_is_marked_alone(compress):
    first = compress(b"nothing here " * 30)
    second = compress(f"{KEY} ".encode() * 30)
    text = "https://example.com/files/" + base64_encode(first + second + b"trailer")
    (finding,) = (one for one in find_secrets(text) if len(one.encodings) == 2)
    marked = base64.b64decode(text[finding.start : finding.end])
    assert second in marked and len(marked) <= len(second) + 4


def test_a_damaged_stream_is_searched_up_to_the_damage():
    # The checksum is spoiled on purpose.
    damaged = gzip.compress(f"{KEY} {generate_text(0, 500)}".encode(), mtime=0)[
        :-8
    ] + bytes(8)
    assert ("base64", "gzip") in [
        one.encodings for one in find_secrets(base64_encode(damaged))
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(COMPRESSORS), st.integers(0, 99), st.binary(max_size=9)
        )
    )
)
def test_any_mix_of_cut_off_streams_and_other_bytes_gives_spans_in_the_text(parts):
    text = base64_encode(
        b"".join(compress(KEY.encode())[:cut] + other for compress, cut, other in parts)
    )
    assert all(0 <= one.start < one.end <= len(text) for one in find_secrets(text))


def test_each_of_many_secrets_among_other_characters_maps_to_its_own_digits():
    text = base64_encode((f"é🙂 {KEY} ".encode() + b"\xff") * 50_000)
    findings = find_secrets(text)
    assert len(findings) == 50_000
    assert all(
        KEY.encode() in base64.b64decode(text[one.start : one.end]) for one in findings
    )


def test_a_plain_secret_is_not_reported_again_from_a_decoded_line():
    assert find_secrets(f"%20 &#32; {SECRET}") == [Finding("assign", 16, 24, ())]


def test_a_very_long_line_with_all_kinds_of_nested_escapes_is_searched_to_the_end():
    line = f"{generate_text(0, 100)} a&amp;amp;amp;amp;b c%252520d e\u200bf " * 1500
    assert find_secrets(line) == []
    (finding,) = find_secrets(line + "to\u200bken&amp;#37;3Dmadeup99")
    assert finding[:3] == ("assign", len(line) + 17, len(line) + 25)


def test_a_cycle_of_decodings_ends(monkeypatch):
    def mirror(text, max_bytes):
        yield DecodedLayer(
            "mirror",
            text[::-1],
            lambda start, end: (len(text) - end, len(text) - start),
        )

    monkeypatch.setattr(secret_scan, "decode_once", mirror)
    assert find_secrets(SECRET[::-1]) == [Finding("assign", 0, 8, ("mirror",))]


def test_deep_nesting_is_unwrapped_and_a_bomb_is_flagged():
    text = "token%" + "25" * 1200 + "3Dmadeup99"
    deep = find_secrets(text)[-1]
    assert (text[deep.start : deep.end], len(deep.encodings)) == ("madeup99", 1201)
    bomb = base64_encode(bz2.compress(bytes(20 << 20)))
    kinds = [one[:3] for one in find_secrets(f"{bomb} {base64_encode(SECRET)}")]
    assert kinds == [
        ("opaque", 0, len(bomb)),
        ("assign", len(bomb) + 9, len(bomb) + 21),
    ]


def test_redaction_changes_only_the_secrets(spark):
    long = generate_text(0, 50_000)
    changed = {
        f"é {SECRET}, {base64_encode(KEY)}.": "é token=[REDACTED], [REDACTED].",
        f"secret: {'0f' * 12}!": "secret: [REDACTED]!",
        f"{long} {KEY}": f"{long} [REDACTED]",
    }
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, *changed, *changed]]
    docs = make_documents_df_with_ids(spark, rows).selectExpr("*", "'mine' AS secrets")
    expected = [(None, changed.get(text, text), "mine") for _, text in rows]
    assert redact_secrets(docs).collect() == expected
    counts = [len(row.secrets) for row in scan_secrets(docs).collect()]
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [2, 2, 1] * 2
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()


def test_the_query_on_sample_documents(spark, medium_dir):
    found = collect_by_id(queries.secret_findings(spark, medium_dir))
    assert any(row[-1] for row in found.values())
    for row in read_table_rows(medium_dir):
        spans = reference_secret_matches(row["text"], whole=True)
        names = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        *summary, all_spans = found[row["doc_id"]]
        assert summary == [*counts, sha256(",".join(names))]
        assert set(names) <= set(all_spans.split(","))


def test_the_query_spans_an_assignment_from_its_keyword(spark, tmp_path):
    text = f"🙂 API_KEY = '{'0f' * 12}' token=short {KEY}"
    docs = make_documents_df_with_ids(spark, [(1, text), (2, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:37,hex:13:37,access:51:71"
    assert sorted(queries.secret_findings(spark, str(tmp_path)).collect()) == [
        (1, 1, 1, 1, sha256(spans), spans),
        (2, 0, 0, 0, sha256(""), ""),
    ]
