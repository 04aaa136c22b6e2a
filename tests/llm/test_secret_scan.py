"""Tests for secret scanning. All keys, passwords and addresses are fake and grant no access."""

import random
import re

from fundstrata.llm.secret_scan import STRONG_KINDS, redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import to_multiset, collect_tuples

ACCESS_ID = "AKIA" + "MADEUP" * 2 + "0000"
RANDOM_KEY = "madeUpKey0123456789/ForThisTestOnly+QZXJ"
ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def strong_spans(text: str | None) -> list[tuple]:
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, texts: list) -> list[list[dict]]:
    scanned_df = scan_secrets(documents(spark, enumerate(texts))).orderBy("doc_id")
    return [spans for _, spans in collect_tuples(scanned_df)]


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "😀",
        " ",
        "\n",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
        + ["é " * 10**6 + ACCESS_ID]
    )
    for text, spans in zip(texts, scan_texts(spark, texts), strict=True):
        assert [
            (s["kind"], s["start"], s["end"])
            for s in spans
            if s["kind"] in STRONG_KINDS
        ] == strong_spans(text)


def test_weak_candidates_require_complementary_match_in_scope(spark):
    cases = {
        "pwd=hunter2": [],
        RANDOM_KEY: [],
        "user=ann at https://db.example/main": [],
        "pwd=hunter2 and pwd=hunter3": [],
        "user=ann\npwd=hunter2": ["user", "password"],
        "user=ann\n \npwd=hunter2": [],
        f"user=ann{' ' * 200}pwd=hunter2": ["user", "password"],
        f"user=ann{' ' * 201}pwd=hunter2": [],
        f"pwd=hunter2{' ' * 201}user=ann": [],
        "host: db.example token=made-up-token-value": ["host", "assign"],
        f"{ACCESS_ID} {RANDOM_KEY} s3://bucket.example": ["access", "key", "endpoint"],
        "commit 0123456789abcdef at https://code.example": ["hex"],
        "postgres://ann:hunter2@db.example/main": ["endpoint", "url_password"],
    }
    findings = scan_texts(spark, list(cases))
    assert (
        dict(
            zip(
                cases,
                ([span["kind"] for span in spans] for spans in findings),
                strict=True,
            )
        )
        == cases
    )


def test_spans_of_same_credential_share_an_id(spark):
    (spans,) = scan_texts(
        spark, [f"user=ann pwd=first\n\nuser=bob pwd=second\n\n{ACCESS_ID}"]
    )
    assert [span["credential"] for span in spans] == [9, 9, 29, 29, None]


def test_redaction_masks_values_and_rescan_finds_no_secrets(spark):
    cases = {
        None: None,
        "": "",
        "pwd=alone": "pwd=alone",
        '😀 token = "x0123456789abcdef0x" ok': '😀 token = "[REDACTED]" ok',
        f"{ACCESS_ID} {RANDOM_KEY}": "[REDACTED] [REDACTED]",
        "user=ann; pwd=hunter2": "user=[REDACTED]; pwd=[REDACTED]",
    }
    redacted_df = redact_secrets(
        documents(spark, [(None, text) for text in [*cases, *cases]])
    )
    assert to_multiset(redacted_df.select("text", "spans")) == to_multiset(
        (text, "extra") for text in [*cases.values()] * 2
    )
    assert scan_secrets(redacted_df).filter("size(spans) > 0").isEmpty()


def test_handles_empty_input(spark):
    assert scan_secrets(documents(spark, [])).isEmpty()
