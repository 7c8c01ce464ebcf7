"""Chat texts, page texts, license scan and the learned models. All inputs are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from courtflow.llm import chat_format, html_text, interpolated_lm, language_id, license_rules, license_scan, quality_classifier


@settings(deadline=None)  # the first call also loads Arrow's functions
@given(st.lists(st.text("<|\\ab\n>é"), max_size=20))
def test_escaping_is_reversible_and_leaves_no_marker(texts):
    escaped = chat_format.escape(pa.array(texts, pa.string())).to_pylist()
    assert [chat_format.unescape(text) for text in escaped] == texts
    assert not any("<|" in text for text in escaped)


def test_conversations_read_back_as_written(spark):
    # Invented turns, some with this template's own markers in them.
    rows = [
        (1, 0, "user", "hi <|end|>\n"), (1, 1, "assistant", "é<|turn|>"), (1, 2, "assistant", None), (2, 0, None, "x"),
        (None, 1, "assistant", "lost"), (3, 5, "assistant", "b"), (3, 5, "assistant", "b"), (3, None, "user", ""),
    ]
    frame = spark.createDataFrame([(*row, 9) for row in rows], "conv_id long, turn long, role string, text string, formatted int")
    want = {
        1: [("user", "hi <|end|>\n"), ("assistant", "é<|turn|>"), ("assistant", "")], 2: [("", "x")],
        None: [("assistant", "lost")], 3: [("user", ""), ("assistant", "b"), ("assistant", "b")],
    }
    found = chat_format.format_conversations(frame).collect()
    assert {r.conv_id: chat_format.read_turns(r.formatted) for r in found} == want
    for row in found:
        spans = [chat_format.unescape(row.formatted[s.start : s.start + s.length]) for s in row.loss_spans]
        assert spans == [text for role, text in want[row.conv_id] if role == "assistant"]
    assert chat_format.conversation_digests(frame.limit(0)).count() == 0


def test_article_text_without_what_surrounds_it():
    page = (
        "<head><title>T</title></head><body><nav>menu</nav><article class='post'><h1>A &amp; B</h1><p>one <b>t</b>wo<br>"
        "three<script>'</p>'</script><div class='ad-slot'>buy</div><section id=comments>me too</section></article><p>out"
    )
    assert " ".join(block.text for block in html_text.page_blocks(page)) == "A & B one two three"
    assert html_text.page_blocks(None) == [] and html_text.page_blocks("<p") != []


def test_what_a_site_repeats_is_removed(spark):
    html = "<div>Welcome back</div><div>Story {0} tells of {0}</div><p>Write to us</p>"
    rows = [(i, f"http://a.org/{i}", html.format(i)) for i in range(9)] + [(10, "http://b.org/", html.format(1)), (11, None, None)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[4] == "Story 4 tells of 4" and texts[10] == "Welcome back Story 1 tells of 1 Write to us" and texts[11] == ""


def page_texts_of(spark, pages):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_what_a_site_repeats_inside_articles_is_removed_but_shared_passages_stay(spark):
    page = "<article><p>Story {0} tells of {0}</p>{1}<p>Thank you for reading</p></article>"
    found = page_texts_of(spark, [page.format(i, "<p>As said before</p>" if i < 4 else "") for i in range(9)])
    assert found == [f"Story {i} tells of {i}" + " As said before" * (i < 4) for i in range(9)]


def test_a_small_article_does_not_replace_the_story(spark):
    story = "<main><div>The long story of this page, told in full</div></main><article>Read next</article>"
    assert page_texts_of(spark, [story]) == ["The long story of this page, told in full"]


def test_copied_pages_keep_their_text(spark):
    other = [f"<div>Page {i} is about {i}</div><p>Write to us</p>" for i in range(20)]
    copies = ["<div>A story that was copied</div><p>Write to us</p>"] * 12
    near = [f"<div>A long story that was copied and dated</div><p>Day {i}</p><p>Write to us</p>" for i in range(8)]
    found = page_texts_of(spark, other + copies + near)
    assert found[:20] == [f"Page {i} is about {i}" for i in range(20)]
    assert found[20:32] == ["A story that was copied"] * 12
    assert found[32:] == [f"A long story that was copied and dated Day {i}" for i in range(8)]


def test_license_rules_and_their_order(spark):
    texts = [
        "MIT License, mit-license", "GNU Lesser General Public License v2.1", "SPDX-License-Identifier: Apache-2.0",
        "the permit license", None, "", "Creative Commons Attribution-ShareAlike 4.0",
    ]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    base = {r.doc_id: [(b.first, b.last, b.label) for b in r.base] for r in rows}
    found = {r.doc_id: [d.label for d in r.detections] for r in rows}
    assert base == {0: [(0, 1, "mit"), (2, 3, "mit")], 1: [(2, 4, "gpl")], **{i: [] for i in range(2, 7)}}
    assert found == {0: ["mit", "mit"], 1: ["lgpl"], 2: ["apache-2.0"], 3: [], 4: [], 5: [], 6: ["cc-by-sa"]}
    assert [r.n_words for r in sorted(rows)][3:6] == [3, 0, 0]


def forms(pattern):
    """Texts of every alternative of a license pattern, with and without its optional parts."""
    kind = r"\(\?:((?:[^()]|\((?:[^()]|\([^()]*\))*\))*)\)(\?|\{0,2\})?"
    if group := re.search(kind, pattern):
        inner = [*forms(group[1]), *([""] if group[2] else [])]
        return [text for part in inner for text in forms(pattern[: group.start()] + part + pattern[group.end() :])]
    if "|" in pattern:
        return [text for part in pattern.split("|") for text in forms(part)]
    if choice := re.search(r"\[(\w+)\]|(.)\?", pattern):
        parts = choice[1] or [choice[2], ""]
        return [text for part in parts for text in forms(pattern[: choice.start()] + part + pattern[choice.end() :])]
    return [re.sub(r"\\d\+?", "1", pattern)]


def test_every_form_of_a_license_rule_holds_its_keyword():
    for rule in license_rules.RULES:
        for text in forms(rule.pattern):
            assert re.fullmatch(rule.pattern, text), (rule, text)
            assert rule.keyword in text and any(root in text for root in license_rules.ROOTS), (rule, text)
            assert len(text.split()) <= license_scan.MARGIN, (rule, text)


def places_by_loop(text):
    """The word places that the scan should report: base phrases, and the outermost places of all rules."""
    words = re.sub("[^0-9a-z\x80-\U0010ffff]+", " ", (text or "").lower()).strip().split(" ")
    joined = f" {' '.join(words)} "
    find = lambda pattern: [
        (joined[: m.start()].count(" "), joined[: m.end()].count(" ") - 1) for m in re.finditer(f" (?:{pattern})(?= )", joined)
    ]
    base = sorted((*place, label) for label, phrase in license_rules.BASE_PHRASES.items() for place in find(phrase))
    every = [(*place, r.priority, r.label) for r in license_rules.RULES if r.keyword in joined for place in find(r.pattern)]
    every.sort(key=lambda p: (p[0], -p[1], *p[2:]))
    inside = lambda p, q: q[0] <= p[0] and p[1] <= q[1] and q[2] <= p[2]
    return base, [p for i, p in enumerate(every) if not any(inside(p, q) for q in every[:i])]


def test_long_texts_are_searched_whole(spark):
    random.seed(9)
    parts = [random.choice(forms(rule.pattern)) for rule in license_rules.RULES] + ["mit license", "a", "general", "gnu", "1"]
    texts = [" ".join(random.choices(parts, k=size)) for size in (3, 80, 150, 400, 400)]
    texts += ["x " * gap + "GNU Affero General Public License, version 3.0" for gap in range(490, 540, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_scan.scan_licenses(docs).collect():
        base, found = places_by_loop(texts[row.doc_id])
        assert sorted((b.first, b.last, b.label) for b in row.base) == base
        assert [(d.first, d.last, d.priority, d.label) for d in row.detections] == found


def test_search_time_grows_with_the_text(spark):
    docs = spark.createDataFrame([(1, "MIT License. " * 100_000)], "doc_id long, text string")
    row = license_scan.scan_licenses(docs).selectExpr("size(base) base", "size(detections) found", "n_words").first()
    assert row == (100_000, 100_000, 200_000)


def test_licenses_by_their_other_names(spark):
    texts = ["New BSD License", "Modified BSD License", "Open RAIL-M license", "unauthorised copying of this file"]
    rows = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = [[d.label for d in r.detections] for r in sorted(rows)]
    assert found == [["bsd-3-clause"], ["bsd-3-clause"], ["openrail"], ["proprietary"]]


def test_base_scores_match_a_loop_and_pairs_help(spark):
    random.seed(4)
    follows = {w: random.choices("abcdefghij", k=2) for w in "abcdefghij"}
    rows = []
    for i in range(300):
        words = [random.choice("abcdefghij")]
        while len(words) < 30:
            words.append(random.choice(follows[words[-1]]))
        rows.append((i, " ".join(words).upper() if i % 3 else " ".join(words), i % 5 == 0))
    rows += [(1000, None, False), (1001, "", True), (1002, "zz", True), (None, "a b", False), (0, rows[0][1], True)]
    found = interpolated_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    seen = Counter(t for _, text, held_out in rows if not held_out for t in tokens(text))
    total, kinds = sum(seen.values()), len(seen)
    want = Counter(
        (i, len(tokens(t)), round(sum(math.log10((seen[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in tokens(t)), 6))
        for i, t, _ in rows
    )
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in found) == want
    held_out = [r for r in found if r.held_out and r.n_tokens > 5]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)


def predicted(texts, context, symbol):
    """The probability of a byte after a context, by a plain recursion over counts in the texts."""
    after = lambda c: Counter(text[i] for text in texts for i in range(5, len(text)) if text[i - len(c) : i] == c)
    lower = (lambda s: predicted(texts, context[1:], s)) if context else (lambda s: 1 / 256)
    seen = after(context)
    if not seen:
        return lower(symbol)
    rest = 1 - sum(map(lower, seen))
    whole = sum(seen.values()) + len(seen) * (rest > 1e-9)
    return seen[symbol] / whole if symbol in seen else len(seen) / whole * lower(symbol) / rest


def test_code_lengths_match_a_recursion_and_probabilities_add_up_to_one(spark):
    texts = {"xx": ["Abra cadabra", "abba\tbra"], "yy": ["où où", "abro"]}
    docs = spark.createDataFrame([(text, lang) for lang in texts for text in texts[lang]], "text string, lang string")
    model = language_id.learn_languages(docs)
    plain = {lang: [b"     " + t.lower().replace("\t", " ").encode() for t in texts[lang]] for lang in texts}
    symbols = sorted(set(language_id.SYMBOL.tolist()))
    for context in (b"     ", b" cada", b"zabra", b"\x00\x01\x02\x03\x04", "é où".encode()[-5:]):
        keys = np.array([int.from_bytes(context + bytes([s]), "big") for s in range(256)])
        found = np.exp2(-language_id.byte_costs(model, keys).astype(float))
        assert np.allclose(found.sum(0), 1, atol=1e-4)
        for i, lang in enumerate(model.languages):
            for symbol in [*b"abrod ", 0xC3, 0xB9, symbols[-1]]:
                assert math.isclose(found[symbol, i], predicted(plain[lang], context, symbol), rel_tol=1e-3)
    small = language_id.learn_languages(docs, cells=40)
    assert 0 < sum(len(level.strings) for level in small.levels) * 2 <= 40


def test_languages_are_told_apart(spark):
    random.seed(6)
    syllables = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "ei"]}
    text = lambda lang: " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(8))
    known = [(i, text(lang), lang) for i in range(80) for lang in syllables] + [(1, None, "xx"), (2, "abc", None)]
    model = language_id.learn_languages(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = [(i, text("xx" if i % 2 else "yy")) for i in range(50)] + [(98, None), (99, "12 !?"), (100, "")]
    docs = spark.createDataFrame(asked, "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs, model).collect()}
    assert found == {**{i: "xx" if i % 2 else "yy" for i in range(50)}, 98: "und", 99: "und", 100: "und"}
    nothing = language_id.learn_languages(docs.selectExpr("text", "string(null) lang"))
    assert {r.lang_pred for r in language_id.identify_languages(docs, nothing).collect()} == {"und"}


def test_quality_is_learned_from_positives_and_unlabelled_text(spark):
    random.seed(7)
    words = "Lorem ipsum dolor sit amet consectetur adipiscing elit".split()
    good = lambda: " ".join(random.choices(words, k=random.randint(5, 80))) + "."
    junk = lambda: " ".join(w.upper() + "!!" for w in random.choices(words, k=random.randint(5, 80)))
    rows = [(i, junk() if i % 5 == 0 else good()) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame([(*row, "f") for row in rows], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(300)] + [(5000, 1), (3, None)], "doc_id long, quality int")
    model = quality_classifier.learn_quality(quality_classifier.feature_table(docs), labels)
    kept = {r.doc_id for r in quality_classifier.keep_quality(docs, model).collect()}
    assert kept - {900, 901} == {i for i in range(600) if i % 5}
    table = quality_classifier.feature_table(docs)
    scores = table.select("doc_id", quality_classifier.quality_score(model).alias("score")).collect()
    assert {r.doc_id for r in scores if r.score >= quality_classifier.THRESHOLD} == kept
    unlabelled = quality_classifier.learn_quality(table, labels.limit(0))
    assert quality_classifier.keep_quality(docs, unlabelled).count() == len(rows)
