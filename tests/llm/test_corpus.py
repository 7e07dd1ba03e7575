"""Corpus operators against brute force, round trips and held-out rows, on texts made up for the tests."""

from __future__ import annotations

import json
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimlake.llm import cotraining, decontaminate, licenses, line_chunks, main_text, packing, rule_votes, sharding, simhash, url_lists

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"


def words(rng, n, pool=4000):
    return [f"w{int(pool * rng.random() ** 2)}" for _ in range(n)]


def corpus(spark, texts):
    """Documents with an extra column that clashes with a name some operators return."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = ["\n".join(" ".join(words(rng, rng.randint(5, 40))) for _ in range(rng.randint(1, 12))) for _ in range(120)]
    long = " ".join(words(rng, 9000))
    near = [out[3].replace(out[3].split()[k], f"x{k}", 1) for k in range(0, 12, 3)]
    return [*out, None, "", " \n\t ", "one", "two words", long, long, *[out[7]] * 20, *near, "same same same " * 60, "É Ü ß\n" * 3]


def test_simhash_groups_equal_brute_force(spark, texts):
    def fingerprint(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        if not w:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            low = min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
            changed |= low != root[i]
            root[i] = low
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(corpus(spark, texts)).collect()}
    assert got == {i: (p, root[i]) for i, p in enumerate(prints)}
    assert simhash.drop_near_duplicates(corpus(spark, texts)).count() == len(set(root))
    assert simhash.near_duplicates(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_fingerprints_within_the_radius_share_a_meeting_point(radius):
    rng = random.Random(radius)
    ball = simhash.ball(radius)
    for _ in range(30):
        one = rng.getrandbits(64)
        two = one ^ sum(1 << b for b in rng.sample(range(64), radius))
        points = [{(one_or_two & m ^ f) % (1 << 64) for m, f in ball} for one_or_two in (one, two)]
        assert points[0] & points[1]


def test_rule_measures_equal_brute_force(spark, texts):
    def brute(text):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(windows)
        covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    texts = [*texts, "a# b$$ <c>\na# b$$ <c>\nd"]
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = rule_votes.judge(corpus(spark, texts)).collect()
    assert {r.doc_id: tuple(r[n] for n in names) for r in judged} == {i: brute(t) for i, t in enumerate(texts)}
    assert all(r.shard == "mine" and r.kept <= (not r.base_failed) for r in judged)
    assert rule_votes.judge(corpus(spark, [])).count() == 0


def test_votes_separate_junk_from_prose(spark):
    rng = random.Random(3)
    prose = [" ".join(words(rng, 120)) for _ in range(150)]
    junk = [" ".join(w + "###" for w in words(rng, 120)) for _ in range(20)]
    kept = {r.doc_id for r in rule_votes.judge(corpus(spark, prose + junk)).where("kept").collect()}
    assert kept == set(range(150))


def test_repeated_passages_stay_once_wherever_they_stand(spark):
    rng = random.Random(8)
    line = lambda: " ".join(words(rng, rng.randint(15, 30), 10**6))
    passage = [line() for _ in range(5)]
    texts = ["\n".join([line(), *passage, line()][rng.randint(0, 1) :]) for _ in range(30)] + ["\n".join([line(), "All rights reserved."]) for _ in range(20)]
    out = {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(corpus(spark, texts)).collect()}
    assert out[0] == texts[0]
    assert all(not set(passage) & set(out[i].split("\n")) for i in range(1, 30))
    assert all(set(texts[i].split("\n")) - set(passage) <= set(out[i].split("\n")) for i in range(50))


def test_repeated_passages_of_short_lines_go_whole(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(words(rng, n, 10**6))
    passages = [[line(n) for _ in range(k)] for k, n in ((3, 17), (4, 13), (8, 6)) for _ in range(30)]
    texts = ["\n".join([line(9), *p, line(9)]) for _ in range(3) for p in passages]
    out = {r.doc_id: r.text.split("\n") for r in line_chunks.drop_repeated_passages(corpus(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert out[i] == (lines if i < len(passages) else [lines[0], lines[-1]])


def test_repeated_passages_equal_a_search_of_all_pairs_of_lines(spark):
    """A line goes if it stood earlier beside an equal neighbour, and such lines in a row have 40 words."""
    rng = random.Random(10)
    pool = [[" ".join(words(rng, rng.randint(3, 19), 10**6)) for _ in range(rng.randint(2, 14))] for _ in range(12)]
    texts = []
    for _ in range(70):
        parts = [[" ".join(words(rng, 7, 10**6))] * rng.randint(0, 2) for _ in range(3)]
        for k in range(2):
            passage = rng.choice(pool)
            first = rng.randrange(len(passage))
            parts.insert(2 * k + 1, passage[first : first + rng.randint(2, 14)])
        texts.append([line for part in parts for line in part])
    first = {}
    for i, lines in enumerate(texts):
        for k, pair in enumerate(zip(lines, lines[1:])):
            first.setdefault(pair, (i, k))
    expected = {}
    for i, lines in enumerate(texts):
        again = [False] * (len(lines) + 1)
        for k, pair in enumerate(zip(lines, lines[1:])):
            if first[pair] != (i, k):
                again[k] = again[k + 1] = True
        kept, run = [], []
        for line, repeated in zip([*lines, None], again):
            if repeated:
                run.append(line)
                continue
            kept += run if sum(len(x.split()) for x in run) < 40 else []
            kept += [line] if line is not None else []
            run = []
        expected[i] = "\n".join(kept)
    docs = corpus(spark, ["\n".join(lines) for lines in texts])
    assert {r.doc_id: r.text for r in line_chunks.drop_repeated_passages(docs).collect()} == expected
    found, _ = line_chunks.repeated_lines(docs.withColumn("doc", F.col("doc_id")))
    assert found.count() > 100 and line_chunks.chunks(docs.withColumn("doc", F.col("doc_id"))).where("key IS NOT NULL").count() > 100


def test_odd_texts_pass_the_passage_removal(spark, texts):
    docs = corpus(spark, texts)
    out = {r.doc_id: r for r in line_chunks.drop_repeated_passages(docs.union(docs.limit(3))).collect()}
    assert out[120].text is None and out[121].text == "" and set(out) == set(range(len(texts)))
    lines = lambda some: {x for t in some if t for x in t.split("\n")}
    assert lines(r.text for r in out.values()) >= lines(texts) - {""}
    assert line_chunks.drop_repeated_passages(corpus(spark, [])).count() == 0


def test_benchmark_passages_are_found_with_words_replaced(spark, texts):
    rng = random.Random(2)
    items = [words(rng, 40, 10**6) for _ in range(20)]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (20, None), (21, "short")], "item_id int, text string")
    planted = {}
    for i, item in enumerate(items):
        changed = [("other" if k % 7 == 3 else w.upper()) for k, w in enumerate(item)]  # every seventh word replaced
        planted[len(texts) + i] = " ".join(words(rng, 50) + changed + words(rng, 50))
    docs = corpus(spark, [*texts, *planted.values()])
    found = decontaminate.overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(d, i) for i, d in enumerate(planted)}
    assert all(r.matching >= 30 for r in found)
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == set(range(len(texts)))
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_with_shared_or_missing_ids(spark):
    rng = random.Random(6)
    items = [" ".join(words(rng, 30, 10**6)) for _ in range(6)]
    benchmark = spark.createDataFrame(list(zip([1, 1, 1, None, None, 2], items)), "item_id long, text string")
    docs = corpus(spark, [f"before {t} after" for t in items] + ["nothing of it"])
    found = decontaminate.overlaps(docs, benchmark.union(benchmark)).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1), (2, 1), (3, None), (4, None), (5, 2)]
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()] == [6]


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = ["Who wrote Faust?", "What is the capital of Peru", "Lima", "one two three four five six seven", "", "?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["He asked: who wrote FAUST, and who wrote Faust?", "what is the capital of Chile", "one two three four five six seven",
             "who wrote", "Faust", "the capital: Lima.", "", None, "one two three four five six"]
    found = decontaminate.overlaps(corpus(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matching, r.doc_start) for r in found) == [(0, 0, 3, 2), (2, 3, 7, 0), (5, 2, 1, 2)]


def test_packing_is_a_gapless_round_trip(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = open(path, encoding="utf-8").read()
    texts = [*texts, "It's <|ENDOFTEXT|> or <|endoftext|>, isn't\tit?  Ǆ İstanbul Á"]
    rows = packing.pack(corpus(spark, texts), definition, block_size=64).collect()
    tokenizer = packing.Tokenizer.from_str(definition)
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in pieces] == [
            (n, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048].tobytes())) for n, s in enumerate(range(0, len(ids), 2048))
        ]
    for members in by_sequence.values():
        end = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len(by_sequence) <= sum(r.length for r in rows) / 2048 + 6
    assert packing.pack(corpus(spark, []), definition).count() == 0


def test_crossover_keeps_every_item_once():
    rng = random.Random(1)
    sizes = [rng.randint(1, 100) for _ in range(300)]
    one, two = (packing.best_fit([], rng.sample(range(300), 300), sizes, 100) for _ in range(2))
    child = packing.crossover(one, two, sizes, 100, 0.5)
    assert sorted(i for b in child for i in b) == list(range(300))
    assert all(sum(sizes[i] for i in b) <= 100 for b in child)


def test_shards_are_balanced_and_gapless(spark, texts):
    texts = texts * 5
    rows = sharding.assign_shards(corpus(spark, texts), 4).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode()) + 1
        sizes[r.shard] += r["size"]
    largest = max(r["size"] for r in rows)
    assert set(sizes) == set(range(4)) and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(corpus(spark, [])).count() == 0


def test_equal_texts_share_a_shard_unless_that_breaks_the_balance(spark):
    rng = random.Random(7)
    single = [" ".join(words(rng, rng.randint(5, 80))) for _ in range(400)]
    copies = [t for i in range(12) for t in [" ".join(words(rng, 60 + i))] * rng.choice([2, 5, 20])]
    hot = [" ".join(words(rng, 50))] * 400  # about a third of all bytes: more than a shard
    texts = single + copies + hot + [""] * 300
    rows = sharding.assign_shards(corpus(spark, texts), 8).collect()
    homes, sizes, slots = {}, Counter(), {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert [t for t, home in homes.items() if len(home) > 1] == [hot[0]]
    assert max(sizes.values()) - min(sizes.values()) < 0.04 * sum(sizes.values()) / 8 + 2 * max(map(len, texts))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values()) and len(slots) == 8


def test_main_text_without_named_asides_and_with_what_they_wrap():
    names = """reader-comments user-comments comment-thread comment-form comments-title wp-block-comments ad-slot ad-unit google-ad
        leaderboard-ad related-posts related-articles recommended-articles cookie-policy cookie-banner-text privacy-notice notice-text
        mainmenu navbar-collapse breadcrumb-trail footer-widgets share-buttons social-icons""".split()
    story = "A paragraph that is long enough to be the main text of a page, whatever stands beside it or around it in the markup."
    for name in names:
        beside = f"<body><div><p>{story}</p><p>{story}</p><div class='{name}'>Something else that is no part of it</div></div></body>"
        assert main_text.main_text(beside) == f"{story}\n{story}", name
        around = f"<body><div class='{name}'><article><p>{story}</p></article></div><footer>(c)</footer></body>"
        assert main_text.main_text(around) == story, name


def test_main_text_of_words_with_comments_inside():
    text = "These words re<!-- x -->act by 5<!-- -->% to a comment<script>1</script>s and styles, which leave no room between letters."
    assert main_text.main_text(f"<p>{text}</p>") == "These words react by 5% to a comments and styles, which leave no room between letters."


def test_main_text_of_differently_built_pages():
    story = ["A title", "A long paragraph that says a good deal about nothing in particular & goes on.", "Short.", "Another long one, so that the middle of the page is full of text, as it should be."]
    body = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*[s.replace("&", "&amp;") for s in story])
    rest = "<div class='cookie-notice'>We use cookies on this page and many others, please agree to them all now.</div>"
    comments = "<section id=comments><p>What a great article, I read it twice and then told all of my friends.</p></section>"
    for page in (
        f"<body><nav><a>Home</a></nav>{rest}<article>{body}</article>{comments}<footer>(c)</footer></body>",
        f"<header>Site</header><div class=content>{body}</div><form>Name<input></form>{comments}<script>if (a<b) x('</p>')</script>",
        f"<main>{body}</main><aside>Read more of the same kind of thing on the other pages here</aside><footer>cut o",
    ):
        assert main_text.main_text(page) == "\n".join(story)
    assert main_text.main_text(None) == main_text.main_text("<p></p><script>x") == ""


def test_main_text_after_unseen_elements_without_end():
    text = "A paragraph that is long enough to be the main text of a page, whatever stands before it in the markup."
    for before in (
        "<html><head><meta charset=utf-8><title>T</title><body>", "<head><title>T</title><style>p{}</style>", "<head><title>T<body>",
        "<svg width='1' />", "<svg><path d='M0'/></svg><svg/>", "<select><option>", "<iframe src='x'>", "<!-->",
    ):
        assert main_text.main_text(f"{before}<p>{text}</p><svg><text>no</text></svg>").endswith(text), before


def test_main_text_inside_wrappers_named_like_asides():
    text = "A paragraph that is long enough to be the main text of a page, whatever its wrapper is called in the markup."
    side = "<div class='left-sidebar'>Read more of the same kind on other pages</div>"
    for wrapper in ("form id=f", "div class='page no-sidebar'", "div class=has-sidebar", "div class=sidebar"):
        page = f"<body><{wrapper}><nav><ul><li>Home<li>News</ul></nav>{side}<p>{text}</p></{wrapper.split()[0]}><footer>(c)</footer>"
        assert main_text.main_text(page) == text, wrapper
    assert main_text.main_text(f"<div class=no-sidebar>{text}</div><div>{text * 3}</div>") == f"{text}\n{text * 3}"


def test_main_text_keeps_short_blocks_of_the_article():
    text = "A paragraph that is long enough to be found as the main text of a page by the length of its lines."
    cells = [f"c{i}" for i in range(20)]
    table = "<table>" + "".join(f"<tr><th>{c}<td>{c}" for c in cells) + "</table>"
    divs = "".join(f"<div>{c}</div>" for c in cells)
    for wrapper in ("article", "div"):
        for short, expected in ((table, [c for c in cells for _ in "ab"]), (divs, cells)):
            page = f"<body><nav>Home</nav><{wrapper}><div>{text}</div>{short}<section>End</section></{wrapper}><footer>(c)</footer>"
            assert main_text.main_text(page).split("\n") == [text, *expected, "End"]


def test_licences_by_ordered_sentences():
    mit = "\n".join(licenses.SENTENCES[s] for s in ("mit-grant", "mit-condition", "mit-warranty"))
    assert [f[:2] for f in licenses.licences("Copyright (c) 2020 Jo\n\n" + mit.replace(" of ", "\nof "))] == [("MIT", "text")]
    assert [f[:2] for f in licenses.licences("Text. Released under the  MIT license.\nMore.")] == [("MIT", "notice")]
    reverse = "\n".join(licenses.SENTENCES[s] for s in ("gpl-warranty", "gpl-redistribute-3"))
    assert [f[:2] for f in licenses.licences(reverse)] == [("GPL-3.0-or-later", "notice")]
    assert licenses.licences("The pilot has a licence to fly.") == licenses.licences(None) == []


def test_licences_with_names_and_in_other_words():
    bsd = [licenses.SENTENCES[s] for s in ("bsd-grant", "bsd-source", "bsd-binary")]
    names = "Neither the name of Google Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission."
    gnu = "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version."
    for text, licence in {
        "\n".join([*bsd, names]): "BSD-3-Clause",
        "\n".join(bsd): "BSD-2-Clause",
        gnu.format("library", "Lesser", "2.1"): "LGPL-2.1-or-later",
        gnu.format("program", "Affero", "3"): "AGPL-3.0-or-later",
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "This project is licensed\nunder the terms of the ISC license.": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to This Work.": "CC0-1.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License 3.0.": "CC-BY-SA-3.0",
        "Photos are licensed under CC BY 2.0.": "CC-BY-2.0",
        "Released under the GPLv3+.": "GPL-3.0-or-later",
        "Distributed under the GNU LGPL, version 2.1.": "LGPL-2.1-only",
        licenses.SENTENCES["isc-grant"]: "ISC",
    }.items():
        assert [f[0] for f in licenses.licences(text)] == [licence], text
        assert re.search(licenses.ANCHORS, text), text
    assert licenses.licences("The book was published under MIT Press rules, available under the name of its author.") == []


def test_licence_labels_titles_and_denials(spark):
    stated = {
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "Name: tool\nLicense: Apache-2.0\nAuthor: Jo": "Apache-2.0",
        "licence: BSD-3-Clause": "BSD-3-Clause",
        "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble": "GPL-3.0-only",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": "LGPL-2.1-only",
        "Apache License\nVersion 2.0, January 2004": "Apache-2.0",
        "This is not only fun but licensed under the MIT License.": "MIT",
    }
    for text, licence in stated.items():
        assert [f[0] for f in licenses.licences(text)] == [licence], text
    silent = [
        "It is not licensed under the MIT License.", "The code isn't released under the MIT license.", "It can never be distributed under the MIT License.",
        "License: see the office.", "License plates: MIT students collect them.", None, "",
    ]
    for text in silent:
        assert licenses.licences(text) == [], text
    texts = [*stated, *silent, next(iter(stated))]
    rows = licenses.scan(corpus(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [*enumerate(stated.values()), (len(texts) - 1, "MIT")]
    assert licenses.scan(corpus(spark, [])).count() == 0


def test_url_lists_apply_as_of_the_fetch(spark):
    changes = spark.sql("""SELECT list, pattern, action, timestamp(at) AS changed_at FROM VALUES
        ('spam', 'bad.org', 'add', '2024-01-10'), ('spam', 'bad.org', 'remove', '2024-03-01'),
        ('spam', 'bad.org', 'add', '2024-06-01'), ('ads', 'ok.org/shop', 'add', '2024-01-01'),
        ('ads', null, 'add', '2024-01-01') AS t(list, pattern, action, at)""")
    captures = spark.sql("""SELECT page_id, url, timestamp(at) AS fetched_at FROM VALUES
        (1, 'http://www.bad.org/x', '2024-01-09'), (2, 'http://a.bad.org:80/x?y#z', '2024-01-10'),
        (3, 'https://bad.org', '2024-03-01'), (4, 'https://BAD.org/', '2025-09-01'), (5, 'http://ok.org/shop/1', '2024-02-02'),
        (6, 'http://ok.org/shopping', '2024-02-02'), (7, 'http://notbad.org/', '2024-02-02'), (8, null, '2024-02-02'),
        (9, 'http://bad.org', null), (2, 'http://a.bad.org:80/x?y#z', '2024-01-10') AS t(page_id, url, at)""")
    rows = url_lists.listed_captures(captures, changes).collect()
    assert len(rows) == 10
    assert {r.page_id: r.entries for r in rows if r.blocked} == {2: ["spam: bad.org"], 4: ["spam: bad.org"], 5: ["ads: ok.org/shop"]}
    assert url_lists.listed_captures(captures.limit(0), changes).count() == 0


def test_classifier_on_documents_it_has_not_seen(spark):
    rng = random.Random(4)
    good = lambda i: i % 3 > 0
    texts = [" ".join(words(rng, 80) + (["fine"] if good(i) else ["dreadful"])) for i in range(900)]
    docs = corpus(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(good(i)), None) for i in range(500)], "doc_id int, quality int, toxic int")
    rows = cotraining.classify(docs, labels).collect()
    assert len(rows) == 902
    right = [r.kept == good(r.doc_id) for r in rows if 500 <= r.doc_id < 900]
    assert sum(right) / len(right) > 0.95
    assert cotraining.classify(docs, labels).where("good_probability IS NULL").count() == 0


def test_views_learn_from_every_source(spark):
    """All unlabelled documents are asked, and a source with five of them is heard beside one with thousands."""
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 5, "rare").otherwise("frequent").alias("source"),
        F.lit("en").alias("lang"), F.lit(9).alias("n_chars"), F.lit("fine words").alias("text"),
    )
    rows = cotraining.viewed(docs)
    weights = [np.zeros(cotraining.BUCKETS + 1) for _ in range(2)]
    weights[0][-1] = 5.0  # the content view is sure that all are good, the metadata view knows nothing
    told = cotraining.sure_ones(rows, weights, 20, 0.95).collect()
    assert {(r.learner, r.y) for r in told} == {(1, 1)} and len({r.key for r in told}) == len(told) == 20
    rare = {r.key for r in rows.where("source = 'rare'").collect()}
    assert rare <= {r.key for r in told}


def test_classifier_writes_features_where_they_are_made(spark, monkeypatch):
    """Labels are joined without moving the features of the whole corpus."""
    plans, write = [], cotraining.settle_columns

    def noted(df):
        if "content" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df)

    monkeypatch.setattr(cotraining, "settle_columns", noted)
    labels = spark.createDataFrame([(0, 1, 0), (1, 0, 0)], "doc_id int, quality int, toxic int")
    assert cotraining.classify(corpus(spark, ["fine words", "dreadful words", "words"]), labels).count() == 3
    assert plans and not any("Exchange" in p for p in plans)


def test_classifier_without_labels_or_documents(spark):
    docs, labels = corpus(spark, ["some text", None]), spark.createDataFrame([(0, 1, 0)], "doc_id int, quality int, toxic int")
    rows = cotraining.classify(docs, labels.limit(0)).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1] and all(r.kept is None and r.good_probability is None for r in rows)
    assert cotraining.classify(corpus(spark, []), labels).count() == 0


def test_pipeline_keeps_columns_and_ends_in_sequences(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, tables)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        assert stage(spark, docs.limit(0), tables).count() == 0
    assert json.loads(corpus_pipeline.run(spark, tables).limit(1).toJSON().first())["length"] > 0


def test_pipeline_keeps_clashing_columns_and_leaves_only_its_result(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["n_words", "kept", "votes", "_counts", "removed_lines", "row", "doc", "maybe", "fingerprint"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(f"{n} "), F.col("doc_id")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, tables).collect()
        assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names), name
    shared = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(shared))
    assert corpus_pipeline.run(spark, tables).count() > 0
    new = [n for n in set(os.listdir(shared)) - before if os.listdir(f"{shared}/{n}")]
    assert len(new) == 1 and new[0].startswith("corpus-")
