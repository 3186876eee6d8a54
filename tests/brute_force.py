"""Brute-force reference implementations of the jobs that cannot be expressed in SQL.

Each returns the job's expected rows as tuples. Pages are parsed with the standard library's HTML
parser, which shares no code with the parser under test.
"""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter

import pytest

from rosterloom.plans.web_pages import BLOCK_SELECTORS, FIELD_SELECTORS
from rosterloom.sites import CARD_FIELDS, RINGSIDE
from tests.helpers import load
from tests.made_up import PROFILE_BASE_URL

when = itemgetter("fetched_at", "fetch_id")
listing_url = "https://ringside.example/athletes/all?listing={}&page={}".format


class Element:
    def __init__(self, tag, attributes):
        self.tag = tag
        self.attributes = dict(attributes)
        self.descendants = []
        self.text = ""

    def find(self, selector):
        return [
            descendant
            for descendant in self.descendants
            if descendant.tag == selector.tag and descendant.fits(selector)
        ]

    def fits(self, selector):
        classes = (self.attributes.get("class") or "").split()
        if selector.match == "exact":
            return " ".join(classes) == selector.classes
        if selector.match == "regex":
            return any(selector.classes in name for name in classes)
        return selector.classes is None or selector.classes in classes

    def values(self, selector):
        matches = self.find(selector)
        return [
            (
                (element.attributes.get(selector.attr) or "")
                if selector.attr
                else element.text
            )
            for element in matches
        ]

    def first(self, selector):
        return next(iter(self.values(selector)), "")


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", [])]

    def handle_startendtag(self, tag, attributes):
        element = Element(tag, attributes)
        for ancestor in self.path:
            ancestor.descendants.append(element)
        return element

    def handle_starttag(self, tag, attributes):
        element = self.handle_startendtag(tag, attributes)
        if tag not in ("img", "br", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            for element in self.path:
                element.text += data


@cache
def parse(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def number(text):
    text = (text or "").strip(" \t\n\r\f\v")
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def split_value_by_type(text):
    return (None, text) if number(text) is None else (number(text), None)


def parse_count(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", text) else None


def parse_record(text):
    counts = [parse_count(token) for token in text.partition(" ")[0].split("-")[:3]]
    return counts if len(counts) == 3 and None not in counts else None


def fetches(data_dir, kind, good=False):
    """Return deduplicated fetches with a body, oldest first. ``good`` keeps only HTTP 200s."""
    rows = {row["fetch_id"]: row for row in load(data_dir, f"{kind}_fetches")}.values()
    filtered = (
        row
        for row in rows
        if row["html"] is not None and (row["status"] == 200 or not good)
    )
    return sorted(filtered, key=when)


def latest_by_key(rows, *keys):
    return {itemgetter(*keys)(row): row for row in rows}


def latest_listing_pages(data_dir):
    return latest_by_key(fetches(data_dir, "listing"), "listing_id", "page_no")


def parse_total(page):
    return page and parse_count(
        parse(page["html"]).first(RINGSIDE.counter).partition(" ")[0]
    )


def parse_cards(html):
    def extract_field(card, name):
        text = card.first(RINGSIDE.card_fields[name])
        return text if name in ("img", "record") else re.sub("[\"']", "", text.strip())

    return [
        tuple(extract_field(card, name) for name in CARD_FIELDS)
        for card in parse(html).find(RINGSIDE.card)
    ]


def make_slug_builder(data_dir):
    rules = {(rule["slug"], rule["nick_name"]) for rule in load(data_dir, "slug_rules")}

    def build_slug(card):
        slug = "-".join(card[2].lower().split(" "))
        return f"{slug}-{card[1].lower()}" if (slug, card[1]) in rules else slug

    return build_slug


def parse_containers(html, section):
    return [
        [
            [text.strip() for text in container.values(selector)]
            for selector in (section.label, section.value)
        ]
        for container in parse(html).find(section.container)
    ]


@cache
def cells_on(html, compat=False):
    def parse_value(section_no, text):
        if section_no == 2 and "%" in text:
            percent = number(text[:2] if compat else text.partition("%")[0])
            return None if percent is None else repr(percent / 100)
        return text.partition(" ")[0] if section_no == 3 else text

    sections = [parse_containers(html, section) for section in RINGSIDE.sections]
    pairs = [
        (label, parse_value(section_no, text))
        for section_no, containers in enumerate(sections)
        if all(labels for labels, _ in containers)
        for container in containers
        for label, text in zip(*container)
    ]
    return {label: value for label, value in pairs if label and value is not None}


def cell_rows(cells):
    return [(label, *split_value_by_type(value)) for label, value in cells.items()] or [
        ("", None, None)
    ]


def html_select_blocks(data_dir):
    return [
        (page["page_id"], name, pos, text)
        for page in load(data_dir, "pages")
        for name, selector in BLOCK_SELECTORS.items()
        for pos, text in enumerate(parse(page["html"]).values(selector))
    ]


def html_first_fields(data_dir):
    pages = load(data_dir, "pages")
    return [
        (page["page_id"], *map(parse(page["html"]).first, FIELD_SELECTORS.values()))
        for page in pages
    ]


def card_extract(data_dir):
    return [
        (
            row["fetch_id"],
            pos,
            row["listing_id"],
            row["page_no"],
            row["run_date"],
            *card,
        )
        for row in fetches(data_dir, "listing")
        for pos, card in enumerate(parse_cards(row["html"]))
    ]


def section_extract(data_dir):
    return [
        (row["fetch_id"], section_no, pos, row["url"], *texts)
        for row in fetches(data_dir, "profile")
        for section_no, section in enumerate(RINGSIDE.sections)
        for pos, texts in enumerate(parse_containers(row["html"], section))
    ]


def listing_frontier(data_dir):
    pages = latest_listing_pages(data_dir)
    return [
        (
            listing_id,
            page_no,
            total,
            listing_url(listing_id, page_no),
            (listing_id, page_no) in pages,
        )
        for listing_id in sorted({listing_id for listing_id, _ in pages})
        if (total := parse_total(pages.get((listing_id, 0)))) is not None
        for page_no in range(total // 11 + 1)
    ]


def roster_build(data_dir):
    pages = latest_listing_pages(data_dir)
    build_slug = make_slug_builder(data_dir)
    roster = {}
    for listing_id, page_no, _, _, has_page in listing_frontier(data_dir):
        for card in parse_cards(pages[listing_id, page_no]["html"]) if has_page else []:
            roster.pop(build_slug(card), None)
            roster[build_slug(card)] = card
    return [(slug, row_no, *card) for row_no, (slug, card) in enumerate(roster.items())]


def stored_roster(data_dir):
    return [
        itemgetter("slug", "row_no", *CARD_FIELDS)(row)
        for row in load(data_dir, "stored_roster")
    ]


def stored_stats(data_dir):
    stats = defaultdict(dict)
    for row in load(data_dir, "stored_stats"):
        stats[row["slug"]].update(
            {} if row["label"] is None else {row["label"]: row["val"]}
        )
    return dict(stats)


def resolve_profile_pages(data_dir):
    responses = latest_by_key(fetches(data_dir, "profile"), "url")
    pages = {}
    for url, response in responses.items():
        for _ in range(10):
            if response and response["redirect_to"] is not None:
                response = responses.get(response["redirect_to"])
        if response and response["redirect_to"] is None:
            pages[url] = response
    return pages


def crawled_stats(data_dir, roster, compat=False):
    pages = resolve_profile_pages(data_dir)
    return {
        slug: cells_on(pages.get(PROFILE_BASE_URL + slug, {}).get("html"), compat)
        for slug, *_ in roster
    }


def stats_build(data_dir, compat=False):
    stats = crawled_stats(data_dir, stored_roster(data_dir), compat)
    return [(slug, *cell) for slug, cells in stats.items() for cell in cell_rows(cells)]


def stats_build_compat(data_dir):
    return stats_build(data_dir, compat=True)


def percent_corrections(data_dir):
    old, new = (
        crawled_stats(data_dir, stored_roster(data_dir), compat)
        for compat in (True, False)
    )
    return [
        (slug, label, old[slug].get(label), new[slug].get(label))
        for slug in new
        for label in old[slug] | new[slug]
        if old[slug].get(label) != new[slug].get(label)
    ]


def column_names(roster, stats):
    """Return the origin, source name, normalized name and unique final name of each column."""
    fields = ["slug", "img", "nick-name", "name", "weight-class", "record"]
    labels = sorted({label for slug, *_ in roster for label in stats.get(slug, ())})
    columns = []
    for origin, sources, suffix in (("roster", fields, "_x"), ("stats", labels, "_y")):
        for source in sources:
            is_shared = source in labels and source in fields[1:]
            normalized = re.sub(
                "[ /]", "-", re.sub(r"\.", "", (source + suffix * is_shared).lower())
            )
            normalized += "-pm" * bool(
                re.fullmatch("sig-str-(landed|absorbed)", normalized)
            )
            candidates = [
                normalized,
                *(f"{normalized}-{i}" for i in range(2, len(columns) + 3)),
            ]
            available = [
                name
                for name in candidates
                if name not in [column[3] for column in columns]
            ]
            columns.append((origin, source, normalized, available[0]))
    return columns


def curated_column_names(data_dir):
    columns = column_names(stored_roster(data_dir), stored_stats(data_dir))
    record_columns = ["wins", "losses", "draws"]
    rows = [
        (name, origin, source) for origin, source, _, name in columns[:5] + columns[6:]
    ]
    rows = [row for row in rows if row[0] not in record_columns]
    rows += [(name, "record", "record") for name in record_columns]
    return [(*row, pos) for pos, row in enumerate(sorted(rows))]


def curate_strict(data_dir):
    roster = stored_roster(data_dir)
    stats = stored_stats(data_dir)
    columns = column_names(roster, stats)
    return [
        ("unreadable_record", slug, [record])
        for slug, *_, record in roster
        if slug in stats and not parse_record(record)
    ] + [
        (
            "name_clash",
            name,
            sorted(column[1] for column in columns if column[2] == name),
        )
        for name, count in Counter(column[2] for column in columns).items()
        if count > 1
    ]


def curated_cells(roster, stats):
    rows = sorted((row for row in roster if row[0] in stats), key=itemgetter(1, 0))
    table = {}
    for i, (origin, source, _, name) in enumerate(column_names(roster, stats)):
        if (origin, source) != ("roster", "record"):
            table[name] = [
                stats[slug].get(source) if origin == "stats" else [slug, *card][i]
                for slug, _, *card in rows
            ]
    for i, name in enumerate(["wins", "losses", "draws"]):
        table[name] = [str((parse_record(row[-1]) or [-1] * 3)[i]) for row in rows]
    cells = []
    for name, texts in table.items():
        texts = [None if text in ("", "None") else text for text in texts]
        numbers = [number(text) for text in texts if text is not None]
        if None in numbers:
            dtype, values = "string", [(None, text or "-") for text in texts]
        else:
            is_integral = all(
                value.is_integer() and abs(value) <= 2**53 for value in numbers
            )
            dtype = "bigint" if is_integral else "double"
            values = [(float(text or -1), None) for text in texts]
        cells += [
            (rows[i][0], i, name, dtype, *value) for i, value in enumerate(values)
        ]
    return cells


def curate_athletes(data_dir):
    return curated_cells(stored_roster(data_dir), stored_stats(data_dir))


def athlete_table(data_dir):
    rows = defaultdict(list)
    for _, row_no, _, _, value, text in sorted(
        curate_athletes(data_dir), key=itemgetter(2)
    ):
        rows[row_no].append(text if value is None else value)
    dtypes = [
        dtype for _, dtype in sorted({cell[2:4] for cell in curate_athletes(data_dir)})
    ]
    return [
        tuple(
            int(cell) if dtype == "bigint" else cell for cell, dtype in zip(row, dtypes)
        )
        for row in rows.values()
    ]


def full_refresh(data_dir):
    roster = roster_build(data_dir)
    cells = curated_cells(roster, crawled_stats(data_dir, roster))
    return [
        cell if cell[5] is None else (*cell[:4], *split_value_by_type(cell[5]))
        for cell in cells
    ]


def curated_republish(data_dir):
    def index_cells(cells):
        return {
            (slug, name): (value, None) if text is None else split_value_by_type(text)
            for slug, _, name, _, value, text in cells
            if slug not in ("", "None", "-")
        }

    refreshed = full_refresh(data_dir)
    null_value = (None, None)
    old = index_cells(curate_athletes(data_dir))
    new = index_cells(refreshed)
    changes = dict.fromkeys(old, "removed") | dict.fromkeys(new, "added")
    changes |= dict.fromkeys(old.keys() & new, "changed")
    return [
        (*key, change, *old.get(key, null_value), *new.get(key, null_value))
        for key, change in changes.items()
        if refreshed and old.get(key) != pytest.approx(new.get(key), abs=1e-9)
    ]


def refresh_resume(data_dir):
    roster = roster_build(data_dir)
    stats = crawled_stats(data_dir, roster)
    return [
        (slug, row_no, len(stats[slug]), *(parse_record(record) or [-1] * 3))
        for slug, row_no, *_, record in roster
    ]


def crawl_gaps(data_dir):
    pages = latest_listing_pages(data_dir)
    build_slug = make_slug_builder(data_dir)
    gaps = [
        ("unreadable_counter", listing_id, listing_url(listing_id, 0), 1)
        for listing_id in {
            row["listing_id"] for row in load(data_dir, "listing_fetches")
        }
        if parse_total(pages.get((listing_id, 0))) is None
    ]
    listing_id_by_url = {}
    for listing_id, page_no, _, url, has_page in listing_frontier(data_dir):
        if not has_page:
            if (listing_id, page_no - 1) in pages:
                gaps.append(["missing_listing_pages", listing_id, url, 0])
            gaps[-1][3] += 1
            continue
        for card in parse_cards(pages[listing_id, page_no]["html"]):
            listing_id_by_url[PROFILE_BASE_URL + build_slug(card)] = listing_id
    unfetched_urls = listing_id_by_url.keys() - resolve_profile_pages(data_dir)
    return gaps + [
        ("missing_profile", listing_id_by_url[url], url, 1) for url in unfetched_urls
    ]


def roster_upsert(data_dir):
    old, new = (
        {slug: card for slug, _, *card in loader(data_dir)}
        for loader in (stored_roster, roster_build)
    )
    actions = dict.fromkeys(old, "kept") | dict.fromkeys(new, "inserted")
    actions |= {
        slug: "unchanged" if old[slug] == new[slug] else "updated"
        for slug in old.keys() & new
    }
    return [(slug, actions[slug], *card) for slug, card in (old | new).items()]


def stats_upsert(data_dir):
    merged = {slug: ("kept", cells) for slug, cells in stored_stats(data_dir).items()}
    for url, page in latest_by_key(
        fetches(data_dir, "profile", good=True), "url"
    ).items():
        if url.startswith(PROFILE_BASE_URL) and (cells := cells_on(page["html"])):
            slug = url.removeprefix(PROFILE_BASE_URL)
            merged[slug] = ("replaced" if slug in merged else "inserted", cells)
    return [
        (slug, label, action, *split_value_by_type(value))
        for slug, (action, cells) in merged.items()
        for label, value in cells.items()
        if value is not None
    ]


def stats_incremental(data_dir):
    def is_equal(left, right):
        numbers = [number(left), number(right)]
        return left == right or (
            None not in numbers and abs(numbers[0] - numbers[1]) <= 1e-9
        )

    rows, previous_html = [], {}
    pages = latest_by_key(fetches(data_dir, "profile", good=True), "url", "run_date")
    for (url, run_date), page in sorted(pages.items()):
        old, new = cells_on(previous_html.get(url)), cells_on(page["html"])
        num_changed = sum(
            not is_equal(old[label], new[label]) for label in old.keys() & new
        )
        counts = [len(new.keys() - old), len(old.keys() - new), num_changed]
        action = (
            "skipped"
            if previous_html.get(url) == page["html"]
            else "changed" if any(counts) else "same"
        )
        rows.append(
            (
                url,
                run_date,
                action if url in previous_html else "new",
                len(new),
                *counts,
            )
        )
        previous_html[url] = page["html"]
    return rows


def listing_completeness(data_dir):
    pages = latest_by_key(
        fetches(data_dir, "listing"), "listing_id", "run_date", "page_no"
    )
    rows = []
    for crawl_key in latest_by_key(
        load(data_dir, "listing_fetches"), "listing_id", "run_date"
    ):
        total = parse_total(pages.get((*crawl_key, 0)))
        if total is None:
            rows.append((*crawl_key, None, None, None, None, None, "no_counter"))
            continue
        expected = [
            pages.get((*crawl_key, page_no)) for page_no in range(total // 11 + 1)
        ]
        num_missing = expected.count(None)
        num_errors = sum(page["status"] != 200 for page in expected if page)
        num_cards = sum(len(parse_cards(page["html"])) for page in expected if page)
        checks = {
            "missing_pages": num_missing,
            "error_pages": num_errors,
            "count_mismatch": num_cards - total,
        }
        status = next((name for name, failed in checks.items() if failed), "complete")
        rows.append(
            (
                *crawl_key,
                total,
                len(expected),
                num_missing,
                num_errors,
                num_cards,
                status,
            )
        )
    return rows


def selector_drift(data_dir):
    rows = []
    for kind in ("listing", "profile"):
        pages = fetches(data_dir, kind, good=True)
        for name, selector in RINGSIDE.selectors(kind).items():
            previous_rate = None
            for run_date in sorted({page["run_date"] for page in pages}):
                hits = [
                    len(parse(page["html"]).find(selector))
                    for page in pages
                    if page["run_date"] == run_date
                ]
                pages_hit = len(hits) - hits.count(0)
                rows.append(
                    (
                        kind,
                        run_date,
                        name,
                        len(hits),
                        pages_hit,
                        sum(hits),
                        pages_hit / len(hits),
                        previous_rate,
                    )
                )
                previous_rate = pages_hit / len(hits)
    return rows


def opponent_links(data_dir):
    pages = latest_by_key(fetches(data_dir, "profile", good=True), "url")
    return {
        url: set(parse(page["html"]).values(RINGSIDE.opponent_link)) - {""}
        for url, page in pages.items()
    }


def link_discovery(data_dir):
    links = opponent_links(data_dir)
    frontier = {PROFILE_BASE_URL + slug for slug, *_ in stored_roster(data_dir)}
    visited, rows, depth = set(frontier), [], 0
    while frontier:
        depth += 1
        frontier = {
            url: parent
            for parent in sorted(frontier, reverse=True)
            for url in links.get(parent, set()) - visited
        }
        rows += [(url, depth, parent, url in links) for url, parent in frontier.items()]
        visited |= frontier.keys()
    return rows


def opponent_rank(data_dir):
    links = opponent_links(data_dir)
    links = {url: targets.intersection(links) - {url} for url, targets in links.items()}
    scores = {url: 1 / len(links) for url in links}
    for _ in range(20):
        contributions = Counter()
        for url, targets in links.items():
            contributions.update(
                {target: scores[url] / len(targets) for target in targets}
            )
        dangling_mass = sum(
            scores[url] for url, targets in links.items() if not targets
        )
        scores = {
            url: (0.15 + 0.85 * dangling_mass) / len(links) + 0.85 * contributions[url]
            for url in links
        }
    in_degree = Counter(target for targets in links.values() for target in targets)
    return [(url, in_degree[url], len(links[url]), scores[url]) for url in links]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def slug_repair(data_dir):
    urls = {
        row["url"] for row in load(data_dir, "profile_fetches") if row["status"] == 200
    }
    fetched_slugs = {
        url.removeprefix(PROFILE_BASE_URL)
        for url in urls
        if url.startswith(PROFILE_BASE_URL)
    }
    slugs = {slug for slug, *_ in stored_roster(data_dir)}
    rows = []
    for slug in slugs - fetched_slugs - {""}:
        candidates = [
            (distance, other)
            for other in fetched_slugs - slugs
            if (distance := edit_distance(slug, other)) <= 2
        ]
        rows.append(
            (slug, *min(candidates, default=(None, None))[::-1], len(candidates))
        )
    return rows


def sightings(data_dir):
    build_slug = make_slug_builder(data_dir)
    return [
        (build_slug(card), card, row)
        for row in fetches(data_dir, "listing")
        for card in parse_cards(row["html"])
    ]


def stream_roster(data_dir):
    times_by_slug = defaultdict(list)
    latest_cards = {}
    for slug, card, page in sightings(data_dir):
        times_by_slug[slug].append(page["fetched_at"])
        latest_cards[slug] = (*card, page["fetch_id"])
    return [
        (slug, *latest_cards[slug], min(times), max(times), len(times))
        for slug, times in times_by_slug.items()
    ]


def stream_stats_upsert(data_dir):
    return [
        (url, label, page["fetch_id"], *value)
        for url, page in latest_by_key(
            fetches(data_dir, "profile", good=True), "url"
        ).items()
        for label, *value in cell_rows(cells_on(page["html"]))
    ]


def stream_card_profile_join(data_dir):
    profiles, rows = defaultdict(list), set()
    for row in load(data_dir, "profile_fetches"):
        if row["status"] == 200:
            profiles[row["listing_id"], row["url"]].append(when(row))
    for slug, _, page in sightings(data_dir):
        listed_at, candidates = (
            page["fetched_at"],
            profiles[page["listing_id"], PROFILE_BASE_URL + slug],
        )
        matches = [
            fetch
            for fetch in candidates
            if listed_at <= fetch[0] <= listed_at + timedelta(hours=1)
        ]
        rows.add(
            (
                page["fetch_id"],
                slug,
                listed_at,
                *min(matches, default=(None, None))[::-1],
            )
        )
    return list(rows)
