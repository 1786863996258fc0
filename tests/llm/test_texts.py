"""Languages, token counts, main text of pages and chats."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from circlekit.llm import chat, languages, main_text, token_counts


@pytest.fixture(scope="module")
def labelled():
    """Made-up words from syllables that two invented languages use differently."""
    rng = random.Random(6)
    kinds = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["krz", "esch", "ung", "ot"]}
    text = lambda lang, n: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(n))
    return [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "aa"] * 60)], text


def test_languages_are_told_apart(frame, labelled):
    rows, text = labelled
    models = languages.train(frame(rows + [(999, "zz", None), (998, None, "aa")], "doc_id long, text string, lang string"))
    assert models.languages == ["aa", "bb"]
    new = [(0, text("aa", 9), "aa"), (1, text("bb", 9).upper() + "!!", "bb"), (2, None, "und"), (3, "12 %", "und"),
           (4, "", "und"), (5, text("aa", 90_000), "aa"), (6, "xqvw jjyx " * 30, None)]
    got = {r.id: r for r in languages.identify(frame(new, "doc_id long, text string, lang string"), models).collect()}
    assert {i: got[i].lang for i, _, lang in new if lang} == {i: lang for i, _, lang in new if lang}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {i for i, r in got.items() if r.rejected} == {2, 3, 4, 6}


def test_without_labels_or_rows_no_language_is_known(frame):
    schema = "doc_id long, text string, lang string"
    docs = frame([(1, "some text", None), (2, None, "en")], schema)
    rows = languages.identify(docs, languages.train(docs)).collect()
    assert sorted(map(tuple, rows)) == [(1, "und", 0.0, True), (2, "und", 0.0, True)]
    none = frame([], schema)
    assert languages.identify(none, languages.train(none)).collect() == []


def test_letter_probabilities_sum_to_one(frame, labelled):
    models = languages.train(frame(labelled[0], "doc_id long, text string, lang string"))
    codes, _ = languages.letter_stream([labelled[0][0][1]])
    context = languages.grams(codes)[10] >> languages.LETTER_BITS << languages.LETTER_BITS
    known = languages.np.unique(codes).astype(languages.np.int64)
    seen = languages.np.exp(models.log_probabilities(context | known)).sum(axis=0)
    assert seen[0] == pytest.approx(1, abs=0.1)


def brute_count(word, scores, unknown):
    best = (float("-inf"), 0)
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        edges = [0, *[i + 1 for i, c in enumerate(cuts) if c], len(word)]
        pieces = [word[a:b] for a, b in zip(edges, edges[1:])]
        if all(p in scores or len(p) == 1 for p in pieces):
            size = sum(1 if p in scores else len(p.encode()) for p in pieces)
            score = sum(scores.get(p, unknown * len(p.encode())) for p in pieces)
            best = max(best, (round(score, 9), -size))
    return -best[1]


def test_token_counts_equal_brute_force():
    rng = random.Random(8)
    pieces = {"".join(rng.choices("abc", k=k)) for k in (1, 1, 2, 2, 2, 3, 3, 4, 5) for _ in range(4)}
    scores = {p: -rng.random() * 5 for p in pieces}
    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 10))) for _ in range(300)]
    counts = token_counts.count_pieces(list(set(words)), scores, -7.0, token_counts.lengths_by_ending(scores))
    assert counts == {w: brute_count(w, scores, -7.0) for w in words}


def test_token_counts_of_odd_texts(frame, tokenizers_dir):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "the the"), (5, "the"), (6, "x" * 50_000)]
    got = {r.id: r for r in token_counts.count_tokens(
        frame(rows, "doc_id long, text string"), f"{tokenizers_dir}/piece_bpe_32k.model").collect()}
    assert [got[i].n_tokens for i in (1, 2, 3, 4, 5)] == [0, 0, 0, 2, 1]
    assert got[6].n_words == 1 and got[6].n_tokens > 3000


PAGE = """<html><body class="has-sidebar"><header>Site</header><nav><a href=x>Home</a></nav>
<div class="cookie-notice">We use cookies on this page and need your consent.</div>
<div id=content><h1>Title &amp; more</h1><p>First   <b>bold</b>&nbsp;text<br>goes on. <p>Second paragraph that
is a little longer than the first.<ul><li>Point<li>Other point</ul><script>if (a < b) "</p>"</script>
<form><input value=1>Search</form></div><div class="comments"><p>Great article, I have read it twice!</p></div>
<aside>More</aside><footer>&copy; Site"""


def test_main_text_of_a_page():
    assert main_text.extract_main_text(PAGE).split("\n") == [
        "Title & more", "First bold text goes on.", "Second paragraph that is a little longer than the first.",
        "Point", "Other point"]


def paragraphs(word, count, chars):
    return "".join(f"<p>{(word + ' ') * (chars // len(word))}</p>" for _ in range(count))


SECTIONS = "".join(f"<section>{paragraphs(*section)}</section>"
                   for section in [("long", 6, 500), ("less", 4, 300), ("last", 2, 200)])
HEADED = f"<h1>Title</h1>Text <b>right</b> here<p>{'lead ' * 50}</p><div class=body>{paragraphs('body', 6, 500)}</div>"


@pytest.mark.parametrize("around", [
    "<article>{}</article>", "<main>{}</main>", "<div id=content>{}</div>", "{}",
    "<div><ul><li><a href=x>Link to another page</a></ul><div>Slogan</div><div>{}</div></div>"])
def test_main_text_keeps_the_short_parts_of_an_article(around):
    text = lambda article: main_text.extract_main_text(
        f"<body><nav><a href=x>Home</a></nav>{around.format(article)}<footer>Imprint</footer>").split("\n")
    assert [line[:4] for line in text(SECTIONS)] == ["long"] * 6 + ["less"] * 4 + ["last"] * 2
    assert [line[:15] for line in text(HEADED)] == ["Title", "Text right here", "lead lead lead ", *["body body body "] * 6]


@pytest.mark.parametrize("around", [
    "<div class='layout-with-sidebar'><article>{}</article><div class=sidebar>" + "Aside " * 900 + "</div></div>",
    "<div class='layout-with-sidebar'>{}<div class=sidebar>Aside</div></div>",
    "<main><div id=page class=no-sidebar>{}</div></main>",
    "<div class=sidebar><article>Teaser</article></div><div class=no-sidebar>{}</div>",
    "<form>{}<nav>Menu</nav></form>", "<div hidden>{}</div>"])
def test_main_text_inside_marked_elements(around):
    page = f"<head><title>Name</title><body>{around.format(HEADED)}<footer>Imprint</footer>"
    text = main_text.extract_main_text(page)
    assert [line[:4] for line in text.split("\n")] == ["Titl", "Text", "lead", *["body"] * 6]


@pytest.mark.parametrize("part", [
    "<h2 id=related-work>Related</h2>", "<h2 id=search>Search</h2>", "<h3 class=share>Share</h3>",
    "<section id=share-of-income>The share of income</section>", "<section id=search>Search</section>",
    "<p class=social-history>History</p>", "<p id=comments>A word on comments</p>",
    "<div class='navigation-of-ships'>Ships</div>"])
def test_main_text_keeps_parts_named_for_their_topic(part):
    page = f"<body><nav>Menu</nav><article>{paragraphs('body', 3, 300)}{part}{paragraphs('more', 2, 200)}</article>"
    lines = main_text.extract_main_text(page).split("\n")
    assert len(lines) == 6 and lines[3] == part.split(">")[1].split("<")[0]


@pytest.mark.parametrize("part", [
    "<section id=comments>{}</section>", "<section class='post-comments'>{}</section>", "<div class=share-buttons>{}</div>",
    "<div id=sidebar-left>{}</div>", "<div class='x adContainer'>{}</div>", "<p class=ad>{}", "<aside>{}</aside>"])
def test_main_text_without_marked_parts_however_long(part):
    other = part.format("Other " * 900)
    for article in ("<article>{}</article>", "<div id=content>{}</div>"):
        page = f"<title>Name</title><body><nav>Menu</nav>{article.format('<h1>Title</h1><p>A short article.</p>')}{other}"
        assert main_text.extract_main_text(page) == "Title\nA short article."


def test_main_text_without_comments_and_teasers_that_are_long_or_articles():
    text = main_text.extract_main_text(
        f"<main><article><p>Short article.</p></article><div class=comments>{paragraphs('Comment', 9, 500)}</div>"
        "<div class=related><article><p>Teaser</p></article></div></main>")
    assert text == "Short article."


def test_main_text_of_odd_pages(frame):
    rows = [(1, None), (2, ""), (3, "<p>"), (4, "just text"), (5, "<div>" * 3000 + "deep"), (6, "<nav>x</nav>")]
    got = {r.id: r.text for r in main_text.extract_pages(frame(rows, "page_id long, html string")).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "just text", 5: "deep", 6: ""}
    assert main_text.extract_pages(frame([], "page_id long, html string")).collect() == []


def legal(roles):
    state = chat.START
    for role in roles:
        if role not in chat.FOLLOWS[state]:
            return False
        state = role
    return True


def brute_repair(roles, costs):
    """Least cost over all ways to give each turn a role."""
    least = float("inf")
    for given in itertools.product(chat.ROLES, repeat=len(roles)):
        cost, state = 0.0, chat.START
        for role, new in zip(roles, given):
            gap = chat.GAPS[state, new]
            if new == "system" != role or (new != state and gap is None):
                break
            cost += costs.relabel * (role != new) + (costs.merge if new == state else costs.insert * len(gap))
            state = new
        else:
            least = min(least, cost)
    return least


def test_repairs_are_cheapest():
    for n in (1, 2, 3, 4):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            best, _ = chat.solve(list(roles), chat.START, chat.Costs())
            assert min(best.values()) == brute_repair(roles, chat.Costs())


def test_a_chat_is_one_row_whatever_its_first_turn(frame):
    # Made-up chats: one of two turns, and one that spans more numbers than a part holds.
    rows = [(1, 999, "user", "a"), (1, 1000, "assistant", "b"), (2, 5, "user", "c"), (2, 1005, "assistant", "d")]
    got = chat.format_chats(frame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.n_turns) for r in got) == [(1, 0, 2), (2, 0, 1), (2, 1, 1)]


@pytest.mark.parametrize("part", [1000, 3])
def test_rendered_chats_are_legal_whatever_the_parts(frame, part):
    rng = random.Random(9)
    # Made-up conversations whose roles are wrong in many places.
    rows = [(conv, turn, rng.choice(["user", "Assistant ", "system", "tool", None]), f"t{turn}.")
            for conv in (1, 2, None) for turn in range(20)] + [(7, None, "user", None)]
    schema = "conv_id long, turn int, role string, text string"
    got = chat.format_chats(frame(rows, schema), turns_per_part=part).orderBy("conv_id", "part").collect()
    for conv in (1, 2, None, 7):
        text = "".join(r.text for r in got if r.conv_id == conv)
        turns = text.split("<|end|>\n")
        assert turns.pop() == "" and legal([t.split("|>")[0][2:] for t in turns])
        assert [w for w in re.findall(r"t\d+\.", text)] == [f"t{i}." for i in range(20 * (conv != 7))]
    roles = [r[2].strip().lower() if r[2] else None for r in rows if r[0] == 1]
    whole = [r for r in got if r.conv_id == 1]
    cost = sum(r.merged + 3 * r.relabelled + 2 * r.inserted for r in whole)
    assert cost == min(chat.solve(roles, chat.START, chat.Costs())[0].values())
    assert chat.format_chats(frame([], schema)).count() == 0
