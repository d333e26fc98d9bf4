"""Tests for secret scanning. All credentials here are fake and grant no access."""

import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from casetide.llm.trigrams import TrigramIndex, build_trigram_query
from tests.llm.texts import prose

HEX = "0123456789abcdef" * 2
SECRET_EXAMPLES = {
    "assign": "API_Key' : 'made-up'",
    "access": "AKIA" + "X" * 16,
    "hex": HEX[:24],
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
    "jwt": ".".join(["eyJ" + "X" * 9] * 3),
    "bearer": "Authorization: Bearer " + "X" * 20,
    "url_password": "https://someone:made-up@example.org",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 24,
    "google": "AIza" + "X" * 35,
}


def reference_scan(text, rules):
    spans = [
        (rule.kind, *match.span(0 if rule.kind == "assign" else rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def candidates(pattern, texts):
    query = build_trigram_query(pattern)
    index = TrigramIndex([text.encode() for text in texts], query.trigrams())
    return index.candidates(query).tolist()


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "é", "abc", "cab", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?!a)"]
    ),
    lambda children: st.one_of(
        st.builds("{}{}".format, children, children),
        st.builds("({}|{})".format, children, children),
        st.builds("(?i:{})".format, children),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "*", "+", "{2}", "{1,2}?"]),
        ),
    ),
    max_leaves=7,
)


@settings(max_examples=300, deadline=None)
@given(REGEX_STRATEGY)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = Random(0)
    texts = [
        "".join(rng.choices(["a", "b", "B", "é", "abc", "cab"], k=4))
        for _ in range(200)
    ]
    matching_indices = {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    }
    assert matching_indices <= set(candidates(pattern, texts))
