import re
from hashlib import sha256
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from skyhex.llm.plans import secret_findings
from skyhex.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from skyhex.llm.staging import stage
from skyhex.llm.trigram_index import build_index, search_index
from skyhex.llm.trigram_queries import ANY_TEXT, AllOf, AnyOf, trigram_query
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_corpus_df,
    generate_prose,
)

# All credentials in this file are fake test data.
SAMPLES = {
    "assign": 'API_KEY": "not-a-real-one',
    "access": "AKIA" + "X" * 16,
    "hex": "0f" * 12,
    "private_key": f"-----BEGIN TEST PRIVATE KEY-----\n{'Z' * 40}\n-----END TEST PRIVATE KEY-----",
    "private_key_start": f"-----BEGIN TEST PRIVATE KEY-----\n{'Z' * 40}",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 20,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJ" + "x" * 10] * 3),
    "bearer": "Bearer " + "x" * 24,
    "url_password": "db://user:madeup@example.org",
}


def matches_query(query, text):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def get_spans(row):
    return [tuple(span.values()) for span in row["spans"]]


def test_builds_trigram_queries_for_simple_patterns():
    assert trigram_query("AKIA[A-Z]+") == AllOf((b"aki", b"kia"))
    assert trigram_query(r"(cat|dog)\d+food") == AllOf(
        (AnyOf((b"cat", b"dog")), b"foo", b"ood")
    )
    for pattern in "[0-9a-f]{24,}", "ab", "abc|x", "(abc)?", "(?!abc).", "(?iu:kkk)":
        assert trigram_query(pattern) == ANY_TEXT
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


_PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "é", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d"]),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?:{}){}".format, inner, st.sampled_from(["?", "{0,2}", "{1,2}", "{2}"])
        ),
        st.builds("(?i:{})".format, inner),
    ),
    max_leaves=8,
)


@settings(deadline=None, max_examples=300)
@given(_PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, alphabet="abcABé1"))
    assert not re.search(pattern, text, re.ASCII) or matches_query(
        trigram_query(pattern), text
    )


def test_index_matches_full_scan_and_supports_new_rules(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("abcÉ", k=rng.randrange(12))) for _ in range(300)]
    documents_df = create_corpus_df(spark, texts)
    index_df = stage(build_index(documents_df))
    queries = {
        pattern: trigram_query(pattern) for pattern in ("abc", "aab.*(cca|bÉ)", "zzz")
    }
    hits_by_id = index_by_id(search_index(index_df, queries))
    for doc_id, text in enumerate(texts):
        expected = {
            name for name, query in queries.items() if matches_query(query, text)
        }
        assert set(hits_by_id.get(doc_id, {"names": []})["names"]) == expected

    rule = SecretRule("new", "abc+")
    rows_by_id = index_by_id(find_secrets(documents_df, [rule], index_df))
    assert [get_spans(rows_by_id[i]) for i in range(300)] == [
        rule.find(text) for text in texts
    ]


def test_detects_every_secret_type_without_false_positives(spark):
    filler = generate_prose(Random(2), 3000)
    texts = [
        *(f"{filler} 😀 {sample}" for sample in SAMPLES.values()),
        filler,
        *EDGE_CASE_TEXTS,
    ]
    rows_by_id = index_by_id(find_secrets(create_corpus_df(spark, texts)))
    kinds = [
        [span["kind"] for span in rows_by_id[doc_id]["spans"]]
        for doc_id in range(len(texts))
    ]
    assert kinds == [[kind] for kind in SAMPLES] + [[]] * (1 + len(EDGE_CASE_TEXTS))
    assert get_spans(rows_by_id[1]) == [("access", len(filler) + 3, len(filler) + 23)]


def test_span_minimum_lengths_overlaps_and_ordering(spark):
    cases = {
        "token=12345 " + "AKIA" + "X" * 15 + " " + "f" * 23: [],
        "token=123456": [("assign", 6, 12)],
        "token=token: 123456": [],
        "toKen=123456": [],
        "Secret = '" + "ab" * 12 + "Z'": [("assign", 10, 35), ("hex", 10, 34)],
    }
    rows_by_id = index_by_id(find_secrets(create_corpus_df(spark, list(cases))))
    assert [get_spans(rows_by_id[doc_id]) for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_rules_without_trigrams_do_not_require_index(spark):
    rows_by_id = index_by_id(
        find_secrets(
            create_corpus_df(spark, ["a 12", "b"]), [SecretRule("digits", r"\d+")]
        )
    )
    assert [get_spans(rows_by_id[doc_id]) for doc_id in (0, 1)] == [
        [("digits", 2, 4)],
        [],
    ]


def test_merges_overlapping_secrets_into_one_redaction(spark):
    texts = [f"é token='{'ab' * 12}Z' and {SAMPLES['access']}", "nothing here", None]
    rows_by_id = index_by_id(redact_secrets(create_corpus_df(spark, texts)))
    assert rows_by_id[0]["text"] == "é token='[REDACTED]' and [REDACTED]"
    assert [rows_by_id[doc_id]["text"] for doc_id in (1, 2)] == texts[1:]


def test_redacts_private_keys_of_any_length(spark):
    # The keys are fake test data, and some are truncated intentionally.
    header, _, footer = SAMPLES["private_key"].split("\n")
    keys = [
        "\n".join([header, "DEK-Info: X-CBC", *["Z" * 64] * n, footer])
        for n in (200, 20_000)
    ]
    keys.append(f"{header}\n{'Z' * 64}\n{SAMPLES['private_key']}")
    unterminated_text = footer + f"\n{header}" * 50_000
    texts = [*(f"one {key} two {key} three" for key in keys), unterminated_text]
    rows_by_id = index_by_id(redact_secrets(create_corpus_df(spark, texts)))
    assert {rows_by_id[doc_id]["text"] for doc_id in range(3)} == {
        "one [REDACTED] two [REDACTED] three"
    }
    assert rows_by_id[3]["text"] == unterminated_text


def test_redacts_truncated_private_keys(spark):
    # The keys are fake test data and are truncated intentionally.
    header, body, footer = SAMPLES["private_key"].split("\n")
    cases = {
        f"a {header}\nDEK-Info: X-CBC,00\n\n{body}\r\n{body}\nZZZ": "a [REDACTED]",
        f"{header}\n{body}\nRead more here": "[REDACTED]\nRead more here",
        f"{header}\\n{body}\\n{body}": "[REDACTED]",
        f"{header}\n{body}\n{footer[:14]}": f"[REDACTED]\n{footer[:14]}",
    }
    rows_by_id = index_by_id(redact_secrets(create_corpus_df(spark, list(cases))))
    assert [rows_by_id[doc_id]["text"] for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_indexed_scan_finds_all_base_secrets_in_sample(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assignment_pattern = (
        r"(?i)(?:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([\w+/.=-]+)"
    )
    reference_rules = {
        "assign": (assignment_pattern, 6),
        "access": ("(AKIA[A-Z0-9]+)", 20),
    }
    reference_rules["hex"] = "([0-9a-f]+)", 24
    expected = {
        (doc_id, kind, *match.span(1))
        for doc_id, row in index_by_id(documents_df).items()
        for kind, (pattern, min_length) in reference_rules.items()
        for match in re.finditer(pattern, row["text"] or "", re.ASCII)
        if len(match[1]) >= min_length
    }
    rows_by_id = index_by_id(find_secrets(documents_df))
    actual = {
        (doc_id, *span) for doc_id, row in rows_by_id.items() for span in get_spans(row)
    }
    assert (
        {finding for finding in actual if finding[1] in reference_rules}
        == expected
        != set()
    )


def test_secret_findings_report_full_assignment_span(spark, tmp_path):
    # The credentials are fake test data.
    cases = {
        "😀 token=123456": "assign:2:14",
        "password = 12345": "",
        "Secret = '" + "ab" * 12 + "Z'": "assign:0:35,hex:10:34",
    }
    create_corpus_df(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = index_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, spans in enumerate(cases.values()):
        assert rows_by_id[doc_id]["spans"] == spans
        assert rows_by_id[doc_id]["base_sha256"] == sha256(spans.encode()).hexdigest()
