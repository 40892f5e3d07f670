"""The corpus operators on small made-up texts, against brute force, round trips and held-out rows."""

import hashlib
import itertools
import math
import os
import re

import pyarrow.parquet as pq
import pytest
import tiktoken

from stockflow.llm import bpe, contamination, fingerprints, language, language_model, licenses, near_copies, pages, quality, urls
from stockflow.llm.queries import RANKS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STORY = "the river ran past the old mill where two millers ground corn for the whole valley all year round without any rest at all"
# Odd texts: null, empty, blank, one word, repeated rows, control characters, a long run without spaces.
ODD = [None, "", " \n\t ", "word", STORY, STORY, "\x00\x1c  x \x85", "a" * 3000, "ÄÖ ß Ünder the MIT license, 한국어 👍🏽"]


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd(spark):
    """Documents with extra columns whose names clash with those that the operators make."""
    rows = [(i, text, "x", 1, "y", "z") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, hits string, n bigint, found string, range string")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def test_tokens_equal_a_known_coder(spark, odd, ranks):
    tokens = bpe.read_ranks(ranks)
    known = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    coder = bpe.BytePairCoder(tokens)
    texts = [text or "" for text in ODD] + ["a  b   c\n d \n \ne \n", "it's 'll\t\tx ", "ab" * 200, " " * 700 + "z"]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == known.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
    rows = bpe.encoding_digest(odd, ranks).collect()
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(ODD)}


@pytest.mark.parametrize("part_chars, piece_words", [(contamination.PART_CHARS, contamination.PIECE_WORDS), (100, 4)])
def test_benchmark_hits_equal_brute_force(spark, odd, monkeypatch, part_chars, piece_words):
    monkeypatch.setattr(contamination, "PART_CHARS", part_chars)
    monkeypatch.setattr(contamination, "PIECE_WORDS", piece_words)
    words = STORY.split()
    texts = [*ODD, "Intro. " + " ".join(words[3:15]).upper() + "! end", " ".join(words[:9]), "word, word", " ".join(words * 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = [("9", STORY), ("10", " ".join(words[5:18])), ("short", "Word"), ("none", "..."), ("null", None), ("9", STORY)]
    got = {r.doc_id: r for r in contamination.contamination_report(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        own, hit, found = WORD.findall(ascii_lower(text)), set(), set()
        for name, item in items:
            test = WORD.findall(ascii_lower(item))
            size = min(10, len(test))
            for a, b in itertools.product(range(len(own) - size + 1), range(len(test) - size + 1)) if size else ():
                if own[a : a + size] == test[b : b + size]:
                    hit.update(range(a, a + size))
                    found.add(name)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (got[i].n_words, got[i].n_hit, got[i].n_items, got[i].items_sha256, got[i].contaminated) == (len(own), len(hit), len(found), digest, bool(hit))
    assert contamination.benchmark_hits(odd, spark.createDataFrame(items[:1], "item_id string, text string")).columns == odd.columns


def brute_groups(texts):
    sets, parent = {}, {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = {i: new if p == old else p for i, p in parent.items()}
    return {i: (len(sets[i]), parent[i]) for i in sets}


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 3)  # so that a few copies already make a crowd
    base = [f"w{k}" for k in range(80)]
    texts = [*ODD, " ".join(base), " ".join(base)]
    for k in range(24):
        edit = list(base)
        for place in range(k % 5 + 1):
            edit[(k * 13 + place * 29) % 80] = f"new{k}-{place}"
        texts.append(" ".join(edit))
    docs = list(enumerate(texts))
    got = near_copies.near_copy_groups(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(docs)


def test_fingerprints_follow_weighted_jaccard(spark, odd):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_stability(odd).collect()}
    assert len(rows) == len(ODD)
    assert rows[4].fingerprint == rows[5].fingerprint and rows[4].near_next == 1.0
    for i, text in enumerate(ODD):
        other, text = ODD[(i + 1) % len(ODD)] or "", text or ""
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    sampler = fingerprints.Sampler(samples=4000)
    a, b = (fingerprints.terms_of(t) for t in ("k l m n o " * 9 + STORY, "k l m n o " * 4 + STORY + " more words here"))
    left, right = (dict(zip(t.tolist(), n.tolist(), strict=True)) for t, n in (a, b))
    both = left.keys() | right.keys()
    likeness = sum(min(left.get(t, 0), right.get(t, 0)) for t in both) / sum(max(left.get(t, 0), right.get(t, 0)) for t in both)
    assert abs((sampler.signature(*a) == sampler.signature(*b)).mean() - likeness) < 0.04


def test_url_rules(spark):
    cases = {
        "http://a.example.net/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://Example.NET/de/": ("example.net", "/de/", "net/", "block"),
        "x://example.com/de/9#t": ("example.com", "/de/9", "example.com/de/", "block"),
        "http://a.com/b.net/": ("a.com", "/b.net/", None, "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://w.org/fr/x": ("w.org", "/fr/x", "org/fr/", "allow"),
        "http://net": ("net", "", None, "allow"),
        "http://my.ads-now.com/" + "x" * 400: ("my.ads-now.com", "/" + "x" * 400, None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    frame = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.url_verdicts(frame).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_license_statements(spark, odd):
    texts = ["Under the MIT License. Under the MIT license!", "Apache License, Version 2.0", "CC BY-NC cc-by-nc 4.0", "All rights reserved.",
             "licensed under the GNU General Public License v3", "permit license", None]
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (8, 2, 0, 4, "mit", "mit"), (5, 1, 0, 0, "apache-2", "apache-2"), (8, 2, 0, 3, "cc-by-nc", "cc-by-nc"),
        (3, 0, None, None, "", "all-rights-reserved"), (8, 0, None, None, "", "gpl-3"), (2, 0, None, None, "", ""), (0, 0, None, None, "", ""),
    ]
    assert licenses.license_labels(odd).count() == len(ODD)


def test_license_forms_without_the_word_license(spark):
    expected = {
        "Distributed under the GPL.": "gpl", "Released under Apache 2.0.": "apache-2", "Available under the terms of the MIT": "mit",
        "Subject to the BSD 3-Clause": "bsd-3", "Licensed under GPLv2": "gpl-2", "GPLv3 license": "gpl-3", "GPL2 license": "gpl-2",
        "released under LGPLv3": "lgpl", "Licensed under LGPLv2.1": "lgpl", "released under AGPLv3": "agpl-3", "CC BY-SA 4.0 license": "cc-by-sa",
    }
    rows = licenses.license_labels(spark.createDataFrame(list(enumerate(expected)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert dict(zip(expected, (r.labels for r in rows), strict=True)) == expected


def test_page_text(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav><div class="ad">Buy this now</div>
    <article><h1>A &amp; B</h1><p>First   <b>part</b>.<p>So.</p><form><p>Your mail</p></form><script>var t="</p>"</script>
    <div class="comments"><p>I liked this very long article about many things a lot</p></div></article><footer>&copy; 2020</footer>"""
    frame = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "<p>")], "page_id bigint, url string, html string")
    assert [(r.text, r.n_chars) for r in pages.page_texts(frame).orderBy("page_id").collect()] == [("A & B\n\nFirst part.\n\nSo.", 23), ("", 0), ("", 0)]


def test_word_scores_equal_a_plain_count(spark, odd):
    rows = {r.doc_id: r for r in language_model.text_scores(odd).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in enumerate(ODD)}
    counts = {}
    for i, own in tokens.items():
        for token in () if rows[i].held_out else own:
            counts[token] = counts.get(token, 0) + 1
    n, v = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        base = sum(math.log10((counts.get(t, 0) + 0.1) / (n + 0.1 * (v + 1))) for t in own)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert all(rows[j].score == pytest.approx(rows[i].score) for j in tokens if ODD[j] == ODD[i])
        assert rows[i].base_score == pytest.approx(base) and math.isfinite(rows[i].score) and rows[i].score < 0


@pytest.mark.parametrize("body", ["<body>", "", "<noscript><p>Turn scripts on</p></noscript><body>"])
def test_page_text_without_end_of_head(body):
    page = f"<html><head><meta charset=utf-8><title>T</title>{body}<article><h1>Mills</h1><p>{STORY}</p></article>"
    assert pages.main_text(page, pages.trained_tree()) == f"Mills\n\n{STORY}"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_page_text_keeps_links_and_short_ends(tag):
    menu = "".join(f"<li><a href=/{word}>{word}</a></li>" for word in ("Home", "News", "Contact"))
    body = f"<h1><a href=/m>The mill</a></h1><p>{STORY}</p><p><a href=/map>See the map</a></p><p>{STORY}</p><p>The end.</p>"
    page = f"<html><head><title>T</title></head><body><nav>{menu}</nav><{tag}>{body}</{tag}><footer>Imprint</footer></body></html>"
    text = f"{STORY}\n\nSee the map\n\n{STORY}\n\nThe end."
    assert pages.main_text(page, pages.trained_tree()) == f"The mill\n\n{text}"
    # A menu that no tag marks.
    page = f"<body><ul>{menu}</ul><{tag}><h1>Mills</h1>{body.partition('</h1>')[2]}</{tag}><ul>{menu}</ul></body>"
    assert pages.main_text(page, pages.trained_tree()) == f"Mills\n\n{text}"


def test_article_tags_make_no_difference(small):
    tree = pages.trained_tree()
    for html in pq.read_table(os.path.join(small, "pages.parquet"))["html"].to_pylist():
        assert pages.main_text(html, tree) == pages.main_text(re.sub("</?article>", "", html), tree) != ""


def test_numbers_that_are_no_digits_are_no_letters():
    model = language.LanguageModel({"en": " the mill ", "de": " die alte "})
    assert model.predict(["½ ²³ ①② Ⅷ 7", "_", None, "mill"])[0] == ["und", "und", "und", "en"]


def test_scores_depend_on_word_order(spark):
    words = STORY.split()
    docs = spark.createDataFrame([*((i, STORY) for i in range(60)), (100, " ".join(sorted(words)))], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in language_model.text_scores(docs).collect()}
    assert rows[100].base_score == pytest.approx(rows[0].base_score)
    assert not rows[100].held_out and rows[0].score > rows[100].score + 10


def test_every_chosen_document_teaches_its_language(spark):
    rows = [(i, chr(0x4E00 + i) * 500, "made up") for i in range(20)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), sample_docs=20, sample_chars=400)
    assert all(model.letter[0x4E00 + i] for i in range(20))


def test_models_on_held_out_rows(spark, small):
    docs, labels = (spark.read.parquet(os.path.join(os.path.dirname(small), "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    languages = language.predicted_languages(docs).filter("held_out").join(docs, "doc_id")
    assert languages.filter("lang = lang_pred").count() >= 0.97 * languages.count()
    model = quality.learn_quality(docs, labels.filter("doc_id % 4 != 0"))
    rated = docs.join(labels.filter("doc_id % 4 = 0 and quality = 1 and toxic = 0"), "doc_id")
    kept = rated.filter(quality.graded(rated.text, model, spark)["p_good"] >= quality.KEEP_FROM)
    assert kept.count() >= 0.9 * rated.count()


def test_odd_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(4, 1, 0), (5, None, None), (3, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert quality.quality_grades(odd, labels).count() == len(ODD)
    tagged = odd.selectExpr("doc_id", "text", "if(doc_id = 4, 'en', null) as lang")
    assert {r.doc_id: r.lang_pred for r in language.predicted_languages(tagged).collect()}[0] == "und"
    none = tagged.limit(0)
    test = spark.createDataFrame([], "item_id string, text string")
    for result in (
        language.predicted_languages(none), quality.quality_grades(none, labels.limit(0)), near_copies.near_copy_groups(none),
        fingerprints.fingerprint_stability(none), language_model.text_scores(none), licenses.license_labels(none), contamination.contamination_report(none, test),
    ):
        assert result.count() == 0
    assert not any(r.contaminated for r in contamination.contamination_report(odd, test).collect())
