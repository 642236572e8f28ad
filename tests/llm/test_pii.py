"""Test PII seeds against reference regexes, and pattern bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from stallbook.llm import pii, queries
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
)
from tests.support import collect_values


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


SEED_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in SEED_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_identifiers(rows_by_id, texts):
    return {
        texts[i][s.start : s.end]
        for i, row in rows_by_id.items()
        for s in row.spans
        if s.kind == pii.IDENTIFIER
    }


def test_seeds_are_leftmost_valid_matches(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        " ",
        "-",
        "+",
        "1",
        "25",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "😀",
        "\n",
    ]
    fragments += ["+1 (202) 555-0100", "%"]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.example+c@d.example 1.2.3.4.5.6.7.8 999.1.2.3.4 0001.2.3.4 +4111111111111111",
        *("".join(rng.choices(fragments, k=25)) for _ in range(300)),
    ]
    actual = collect_by_id(pii.find_personal_data(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span for span in actual[doc_id].spans if span.kind != pii.IDENTIFIER
        ] == find_seed_spans(text), text


def test_redacts_long_runs_and_many_matches_in_linear_time(spark):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000 + ".1",
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1 " * 20_000,
    ]
    redacted = collect_by_id(pii.redact(documents(spark, texts)))
    assert [redacted[i].text for i in range(4)] == [
        *texts[:2],
        "[EMAIL]",
        "é [IP] " * 20_000,
    ]


def test_bootstrapping_finds_identifiers_each_round_and_ignores_common_word_contexts(
    spark,
):
    handles = [f"user_{n}x" for n in range(12)]
    texts = [
        *(
            f"{random_text(n, 9)} Reach me: p{n}@mail.example and the q{n}@mail.example"
            for n in range(60)
        ),
        *(
            f"{random_text(n, 9)} reach me {handle}. {random_text(n, 3)} Telegram: {handle}"
            for n, handle in enumerate(handles)
        ),
        "nothing but telegram zed_77q here",
        "the order A12345 and the B99999 shipped " + "and the rest " * 200,
    ]
    docs = documents(spark, texts)
    assert extract_identifiers(
        collect_by_id(pii.find_personal_data(docs, pii.BootstrapConfig(rounds=1))),
        texts,
    ) == set(handles)
    assert extract_identifiers(collect_by_id(pii.find_personal_data(docs)), texts) == {
        *handles,
        "zed_77q",
    }


def test_redaction_preserves_rows_and_columns_and_merges_overlaps(spark):
    texts = [
        "\ufeff😀 a@b.example\ufeff, +1 202 555 0100.",
        "x1.2.3.4y9.9.9.9@b.example!",
        None,
        "clean",
        "clean",
    ]
    docs = documents(spark, [*texts, texts[1], texts[1]], ids=[1, 2, 3, 4, 4, 2, None])
    redacted = pii.redact(
        docs.selectExpr("*", "-1 AS n_chars"), length_column="n_chars"
    )
    assert redacted.columns == [*docs.columns, "n_chars"]
    assert collect_values(redacted, "doc_id", "text", "n_chars") == [
        (None, "[EMAIL]!", 8),
        (1, "\ufeff😀 [EMAIL]\ufeff, [PHONE].", 21),
        *[(2, "[EMAIL]!", 8)] * 2,
        (3, None, -1),
        *[(4, "clean", -1)] * 2,
    ]
    assert set(collect_values(redacted, *CONFLICTING_COLUMNS)) == {
        ("extra",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_sample_corpus_seeds_match_reference_without_python_udfs(
    spark, corpus_dir, corpus
):
    result = queries.personal_data(spark, corpus_dir)
    actual = collect_by_id(result)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    for doc_id, text in corpus.items():
        spans = find_seed_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in SEED_PATTERNS)
        assert actual[doc_id][:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [
            span
            for span in actual[doc_id].spans.split(",")
            if pii.IDENTIFIER not in span
        ] == serialized.split(",")
