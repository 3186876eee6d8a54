"""Synthetic pages and tables for tests, with deliberately malformed markup and values."""

import random
from datetime import date, datetime, timedelta
from itertools import count

from rosterloom.sites import CARD_FIELDS, RINGSIDE

PROFILE_BASE_URL = RINGSIDE.profile_base
START_TIME = datetime(2024, 3, 3)


def make_element_html(selector, content):
    """Build an HTML element matching the selector, or an empty string if content is None."""
    if content is None:
        return ""
    opening_tag = f'<{selector.tag} class="{selector.classes}"'
    if selector.attr:
        return f'{opening_tag} {selector.attr}="{content}">'
    return f"{opening_tag}>{content}</{selector.tag}>"


def card(name, nick_name=None, weight_class=None, record="1-0-0 (W-L-D)", img=None):
    fields = dict(zip(CARD_FIELDS, (img, nick_name, name, weight_class, record)))
    inner_html = "".join(
        make_element_html(RINGSIDE.card_fields[field], text)
        for field, text in fields.items()
    )
    return make_element_html(RINGSIDE.card, inner_html)


def make_listing_html(counter_text, *cards):
    return make_element_html(RINGSIDE.counter, counter_text) + "".join(cards)


def container(section_no, labels, values):
    section = RINGSIDE.sections[section_no]
    children = [make_element_html(section.label, text) for text in labels]
    children += [make_element_html(section.value, text) for text in values]
    return make_element_html(section.container, "".join(children))


def make_profile_html(*fields):
    """Build a profile page with one container per (section number, label, value) tuple."""
    return "".join(
        container(section_no, [label], [value]) for section_no, label, value in fields
    )


def links(*slugs):
    return "".join(
        make_element_html(RINGSIDE.opponent_link, PROFILE_BASE_URL + slug) + "</a>"
        for slug in slugs
    )


def make_fetch(fetch_id, html, minute=0, **columns):
    fetched_at = START_TIME + timedelta(minutes=minute)
    defaults = {
        "listing_id": 1,
        "run_date": fetched_at.date(),
        "attempt": 1,
        "elapsed_ms": 5,
        "status": 200,
    }
    return {
        "fetch_id": fetch_id,
        "fetched_at": fetched_at,
        "html": html,
        **defaults,
        **columns,
    }


def make_listing_fetch(fetch_id, page_no, html, minute=0, listing_id=1, **columns):
    url = RINGSIDE.listing_url.format(listing_id=listing_id, page_no=page_no)
    return make_fetch(
        fetch_id,
        html,
        minute,
        listing_id=listing_id,
        page_no=page_no,
        url=url,
        **columns,
    )


def make_profile_fetch(fetch_id, slug, html, minute=0, **columns):
    return make_fetch(
        fetch_id, html, minute, **{"url": PROFILE_BASE_URL + slug, **columns}
    )


def make_athlete(slug, row_no, **columns):
    return {"slug": slug, "row_no": row_no, **dict.fromkeys(CARD_FIELDS, ""), **columns}


def make_bio_field(slug, label, value, seen_at=START_TIME):
    """Build a block archive row for a container in the last section of a profile."""
    key_columns = {"slug": slug, "seen_at": seen_at, "section_no": 4, "block_pos": 0}
    return key_columns | {"label_texts": [label], "value_texts": [value]}


def stats(slug, values):
    return [
        {"slug": slug, "label": label, "val": str(val)} for label, val in values.items()
    ]


NAMES = [
    "Ana Reyes",
    " Kit O'Dell\n",
    "José  Lima Jr.",
    "\xa0Мира Вук",
    '" Ace "',
    "None",
    "",
    None,
]
NAMES += [
    "Ana Reye",
    "😀 Zed",
    "ｚ Wide",
    "12",
    "a",
    *(f"Extra {letter}" for letter in "abcdefgh"),
]
NICKNAMES = ['"Twin"', "Twin", "twin", "Big Gear", "", None, "None", 'a,"b"\r\nc\\']
WEIGHT_CLASSES = [
    "Flyweight",
    "Flyweight",
    "\nFlyweight\n",
    "flyweight",
    "Women's",
    "-",
    "None",
    "",
    None,
]
MALFORMED_RECORDS = [
    "",
    None,
    "20-3",
    " 1-2-3",
    "1–2–3",
    "1-2-3x",
    "1-2-3\n",
    "1234567890-0-0",
    "1-2-3-x",
]
LABELS = [
    "Age",
    "AGE",
    " Age\xa0",
    "Height",
    "Weight",
    "Reach",
    "KO/TKO",
    "KO TKO",
    "ko-tko-2",
    "SUB",
]
LABELS += [
    "DEC",
    "Sig. Str. Landed",
    "sig-str-landed-pm",
    "Sig. Strikes Landed",
    "Status",
    "slug",
]
LABELS += [
    "Sig. Strikes Attempted",
    "name",
    "Name",
    "record",
    "Wins",
    "wins",
    "`a`.b",
    ".",
    "",
    " ",
]
NUMERIC_STRINGS = [
    "0",
    "-0",
    "1",
    "2",
    "3",
    "72",
    "72.00",
    " 72. ",
    ".5",
    "+7.2e1",
    "-1",
    "1e17",
    "500",
]
NON_NUMERIC_STRINGS = [
    "",
    "None",
    "none",
    "-",
    "1,200",
    "1_000",
    "nan",
    "inf",
    "12d",
    "0x1p3",
    "1e999",
    "１２",
]
NON_NUMERIC_STRINGS += [
    "57%",
    "57.9%",
    "100%",
    "5%",
    "5 %",
    "%",
    "x%",
    "4 (57%)",
    " 4",
    'say "hi",\nthen é',
]


def make_edge_case_tables(seed):
    """Generate small random tables with many hot keys, ties, duplicates, gaps and malformed values."""
    rng, ids = random.Random(seed), count(10**12)

    def choose_skewed(choices):
        return choices[0] if rng.random() < 0.3 else rng.choice(choices)

    def make_stat_value(label):
        return rng.choice(
            NUMERIC_STRINGS
            if rng.random() < 0.75 or label in ("SUB", "DEC")
            else NON_NUMERIC_STRINGS
        )

    def make_card_fields():
        record = f"{rng.randint(0, 3)}-{choose_skewed([0, 0, 0, 1])}-{choose_skewed([0] * 9 + [1])} (W-L-D)"
        return {
            "img": choose_skewed(
                ["/stand-in.png", "", None, *(f"/{i}.png" for i in range(90))]
            ),
            "nick_name": choose_skewed(NICKNAMES),
            "name": choose_skewed(NAMES),
            "weight_class": choose_skewed(WEIGHT_CLASSES),
            "record": record if rng.random() < 0.8 else rng.choice(MALFORMED_RECORDS),
        }

    def make_labels_and_values():
        labels = rng.choices(LABELS, k=choose_skewed([1, 1, 1, 1, 1, 2, 3, 0]))
        values = [
            rng.choice(NUMERIC_STRINGS + NON_NUMERIC_STRINGS)
            for _ in range(choose_skewed([1, 1, 1, 2, 3, 0]))
        ]
        return labels, values

    def make_fetch_kwargs(html):
        status = choose_skewed([200] * 8 + [None, None, 404, 429, 500, 301])
        columns = {
            "minute": rng.choice([0, 4, 7]) * 1440
            + rng.choice([0, 0, 5, 9, 10, 19, 60, 61, 130]),
            "listing_id": choose_skewed([901, 901, 902, 903, 2**40]),
            "attempt": rng.randint(1, 4),
            "elapsed_ms": rng.choice([None, -5, 0, 1, 240_000, 300_000, 2**31 - 1]),
            "status": status,
            "error": None if status else rng.choice(["timeout", None]),
        }
        truncated_html = html[: html.find(">", rng.randint(0, len(html))) + 1]
        return {
            "fetch_id": next(ids),
            "html": choose_skewed([html] * 9 + [None, "", truncated_html]),
            **columns,
        }

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    slugs = [
        (name or "").strip().replace("'", "").lower().replace(" ", "-")
        for name in NAMES
    ]
    slugs = list(
        dict.fromkeys(slugs + ["ana-reyes-twin"] + [f"ana-rey{i}" for i in range(25)])
    )
    counter_texts = [
        "23 Athletes",
        "22",
        "10 Athletes",
        "0 Athletes",
        " 5 Athletes",
        "1,200 Athletes",
        None,
    ]
    listing_fetches = [
        make_listing_fetch(
            page_no=rng.choice([0, 0, 1, 2, 3, -1]),
            **make_fetch_kwargs(
                make_listing_html(
                    choose_skewed(counter_texts),
                    *(card(**make_card_fields()) for _ in range(4)),
                )
            ),
        )
        for _ in range(120)
    ]
    bodies = [
        "".join(
            container(rng.randint(0, 4), *make_labels_and_values()) for _ in range(8)
        )
        + links(*rng.sample(slugs, 1))
        for _ in slugs
    ]
    profile_fetches = []
    for slug in (choose_skewed(slugs[:-6]) for _ in range(260)):
        profile_body = bodies[slugs.index(slug)]
        html = choose_skewed(
            [
                profile_body,
                profile_body,
                profile_body + "<!-- served at noon -->",
                rng.choice(bodies),
            ]
        )
        redirect_url = (
            PROFILE_BASE_URL + rng.choice(slugs) if rng.random() < 0.6 else None
        )
        profile_fetches.append(
            make_profile_fetch(
                slug=slug, redirect_to=redirect_url, **make_fetch_kwargs(html)
            )
        )
    profile_fetches.append(
        make_profile_fetch(next(ids), "", bodies[1], url="https://elsewhere.example/a")
    )

    run_dates = [
        date(2023, 4, 9) + timedelta(days) for days in (0, 1, 30, 61, 62, 200, 300)
    ]
    stable_cards = [make_card_fields() | {"name": f"Steady {i}"} for i in range(4)]
    card_archive = [
        {
            "listing_id": -(i // 12),
            "run_date": run_date,
            "page_no": i // 4 % 3,
            "card_pos": i % 4,
            **fields,
        }
        for run_date in run_dates
        for i, fields in enumerate(
            rng.sample(stable_cards, 3) + [make_card_fields() for _ in range(30)]
        )
    ]
    visits = {
        (
            choose_skewed(slugs[:12]),
            datetime.fromordinal(rng.choice(run_dates).toordinal())
            + timedelta(hours=hour),
        )
        for hour in rng.choices([0, 0, 5, 23], k=60)
    }
    block_archive = [
        {"slug": slug, "seen_at": seen_at, "section_no": i // 3, "block_pos": i % 3}
        | dict(zip(("label_texts", "value_texts"), make_labels_and_values()))
        for slug, seen_at in sorted(visits)
        for i in rng.sample(range(15), rng.choice([1, 10, 15]))
    ]
    stored_roster = [
        make_athlete(
            slug,
            rng.randint(0, 50),
            **{name: text or "" for name, text in make_card_fields().items()},
        )
        for slug in slugs[:22] + slugs[-4:]
    ]
    stored_stats = [
        {
            "slug": slug,
            "label": label,
            "val": make_stat_value(label) if label and rng.random() < 0.95 else None,
        }
        for slug in slugs[2:30]
        for label in choose_skewed([rng.sample(LABELS[:-2], 20)] * 5 + [[None]])
    ]
    rules = [
        ("ana-reyes", "Twin"),
        ("ana-reyes", "Twin"),
        ("ana-reyes-twin", "Twin"),
        ("", "Big Gear"),
    ]
    return {
        "listing_fetches": add_duplicates(listing_fetches),
        "profile_fetches": add_duplicates(profile_fetches),
        "card_archive": add_duplicates(card_archive),
        "block_archive": add_duplicates(block_archive),
        "stored_roster": stored_roster,
        "stored_stats": stored_stats + stats(slugs[29], {"Only outside the roster": 1}),
        "slug_rules": [
            {"slug": slug, "nick_name": nick_name} for slug, nick_name in rules
        ],
        "pages": [
            {"page_id": next(ids), "html": make_tag_soup(rng) if i else None}
            for i in range(200)
        ],
    }


HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<P >",
    "<li>",
    "</li>",
    "<h1>",
    "</h1>",
    "<footer>",
    "</footer>",
    "</div>",
    "<b>",
]
HTML_FRAGMENTS += [
    '<div class="x ad">',
    "<DIV CLASS=ad>",
    "<div class='Ad'>",
    '<div class="add">',
    "<div class=ad/>",
]
HTML_FRAGMENTS += [
    '<div title="a>b" class="ad"/>',
    "<br>",
    "</br>",
    "<p/>",
    "<img>",
    '<img src="a&amp;b">',
    "<a>",
]
HTML_FRAGMENTS += [
    "<a href=/x/>",
    "<a HREF = 'y'>",
    "<a href>",
    "</a>",
    '<html lang="de">',
    "<!DOCTYPE html>",
]
HTML_FRAGMENTS += [
    "<!-- <p>no</p> -->",
    '<script>"</p><p>"</script>',
    "<STYLE>p>li{}</STYLE>",
    "<script/>",
]
HTML_FRAGMENTS += [
    "text ",
    " é\n",
    "&amp;",
    "&#8217;",
    "&nbsp;",
    "a < b",
    "&unknown; ",
    "<?pi?>",
    "</>",
]


def make_tag_soup(rng):
    return "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(0, 40)))
