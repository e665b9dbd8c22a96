"""Quality rules, token counts, secret scans and URL filters against plain Python."""

from __future__ import annotations

import os
import random
import re
import string
from collections import Counter

import pytest

from tests.llm.rows import ODD_TEXTS, PROSE, documents
from tillroll.llm import quality_rules, secrets, token_counts, url_filters


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_match_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c d a b c x a b", "a a a a", "# one\n# one\n\n\n* two | <b>\n# one"]
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: counted(t) for i, t in enumerate(texts)}


def test_quality_rules_keep_prose_and_reject_junk(spark):
    good = "\n".join(" ".join(random.Random(i).sample(PROSE.split(), 20)) for i in range(5))
    junk = " ".join(w + "***" for w in good.split())
    short = PROSE
    rows = quality_rules.judge_quality(documents(spark, [good, junk, short])).orderBy("doc_id").collect()
    assert [(r.base_failed, r.kept) for r in rows] == [(False, True), (False, False), (True, False)]
    assert "symbols" in rows[1].failed_rules


def test_quality_rules_on_empty_table(spark):
    assert quality_rules.judge_quality(documents(spark, ["x"]).limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_match_the_library(spark, tokenizer_path):
    from tokenizers import Tokenizer

    texts = [*ODD_TEXTS, "<|endoftext|>a<|endoftext|> B", "don't I'LL 12345 naïve　x\x1cy 日本語🙂 é́", "ΣΑΣ İ K ſ"]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", token_counts.token_count(docs["text"], tokenizer_path).alias("n")).collect()
    library = Tokenizer.from_file(tokenizer_path)
    assert {r.doc_id: r.n for r in rows} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)
    }


def test_merges_take_the_lowest_rank_first():
    ranks = token_counts.merge_table([("b", "c"), ("a", "b"), ("a", "bc")])
    assert token_counts.count_merges(list("abc"), ranks) == 2
    assert token_counts.count_merges(list("aab"), ranks) == 1
    assert token_counts.count_merges([], ranks) == 0


def spans(text):
    return [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.find_secrets(text)]


def test_known_secret_formats():
    # All credentials here are made up for the test.
    assert spans("Api_Key = 'abcd1234' token:short") == [("assign", "Api_Key = 'abcd1234")]
    assert spans("AKIAABCDEFGH1234 AKIASHORT") == [("access", "AKIAABCDEFGH1234")]
    assert spans("é " + "0a" * 16 + " " + "0a" * 15) == [("hex", "0a" * 16)]
    assert spans("token:token:abcdefgh") == []
    assert spans("ſecret=abcdefgh") == []


def test_entropy_finds_random_strings_and_allows_known_ones():
    # A made-up random string, a UUID, a long word, a path and a placeholder.
    secret = "q7Zp2LxV9tBn4KsW8yRf3HdM6cJg"
    assert spans(f"see {secret}.") == [("entropy", secret)]
    for allowed in ("123e4567-e89b-12d3-a456-426614174000", "word" * 10, "very/long/path/to/some/folder/here", "exampleQ7Zp2LxV9tBn4KsW8yRf"):
        assert spans(allowed) == []


LOWER, UPPER, DIGITS = string.ascii_lowercase, string.ascii_uppercase, string.digits
ALPHABETS = {
    "hex": DIGITS + "abcdef",
    "lower": LOWER + DIGITS,
    "upper": UPPER + DIGITS,
    "base32": UPPER + "234567",
    "mixed": LOWER + UPPER + DIGITS,
    "base64": LOWER + UPPER + DIGITS + "+/",
    "base64url": LOWER + UPPER + DIGITS + "-_",
}


@pytest.mark.parametrize("alphabet", ALPHABETS)
@pytest.mark.parametrize("length, share", [(16, 0.9), (20, 0.95), (24, 0.96), (32, 0.97), (40, 0.97)])
def test_entropy_finds_random_keys_of_every_class(alphabet, length, share):
    # The keys are made up for the test.
    rng = random.Random(length)
    keys = ["".join(rng.choices(ALPHABETS[alphabet], k=length)) for _ in range(500)]
    found = [any(a <= 4 and b >= 4 + length for a, _, b in secrets.find_secrets(f"see {key}.")) for key in keys]
    assert sum(found) >= share * len(keys)


def test_placeholders_excuse_only_the_part_they_stand_in():
    # The key is made up for the test; the last one is from the manuals of AWS.
    key = "q7Zp2LxV9tBn4KsW8yRf3HdM6cJg"
    for text in ("home/example/keys/{}", "example-service-key={}", "{}_placeholder", "user-12345678-{}/example"):
        assert spans(text.format(key)) == [("entropy", key)]
    for text in (f"example{key}", f"keys/{key}Placeholder", "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"):
        assert spans(text) == []


def test_entropy_passes_over_words():
    names = "internationalization Geschwindigkeitsbegrenzung getUserAccountById total_sales_by_month_2024 2024-01-15_12-30-45"
    for text in (PROSE, PROSE.replace(" ", "-"), PROSE.replace(" ", ""), PROSE.title().replace(" ", ""), names):
        assert spans(text) == []


def test_secret_spans_of_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS)
    assert all(r[0] == [] for r in docs.select(secrets.secret_spans(docs["text"])).collect())


RULES = [
    url_filters.host_rule("allow", "org"),
    url_filters.host_rule("block", "site.org", "/a/1"),
    url_filters.host_word_rule("block", "spam"),
    url_filters.UrlRule("block", "[.]exe$", ()),
]


def test_urls(spark):
    expected = {
        "http://www.Site.ORG/a/12?x=1": ("www.site.org", "/a/12", "site.org/a/1", "block"),
        "http://site.org/A/1": ("site.org", "/A/1", "org/", "allow"),
        "http://notsite.org/a/1": ("notsite.org", "/a/1", "org/", "allow"),
        "http://site.org": ("site.org", "", None, "allow"),
        "https://spam-farm.com/x": ("spam-farm.com", "/x", None, "block"),
        "https://spam-farm.org/x": ("spam-farm.org", "/x", "org/", "allow"),
        "https://a.com/get/this.exe#top": ("a.com", "/get/this.exe", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    urls = list(expected) * 2
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filters.judge_urls(pages, RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {i: expected[u] for i, u in enumerate(urls)}
    assert url_filters.judge_urls(pages.limit(0), RULES).count() == 0

def test_many_url_rules(spark):
    rules = [url_filters.host_rule("block", f"site{i}.net") for i in range(100_000)]
    urls = ["http://site7.net/a", "http://www.site99999.net/", "http://site100000.net/", "http://mysite7.net/", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_filters.judge_urls(pages, rules)
    assert len(judged._jdf.queryExecution().toString()) < 100_000
    assert [r.verdict for r in judged.orderBy("page_id").collect()] == ["block", "block", "allow", "allow", "allow"]
    assert {r.verdict for r in url_filters.judge_urls(pages, []).collect()} == {"allow"}
