"""Tests for site selectors against hardcoded synthetic HTML, to catch selector typos."""

import json
from dataclasses import asdict, replace

from rosterloom.crawl.links import extract_page_links
from rosterloom.functions.markup import Selector
from rosterloom.operators.attributes import with_cells
from rosterloom.operators.extract import extract_total
from rosterloom.plans import web_pages
from rosterloom.plans.cards import extract_cards
from rosterloom.sites import CARD_FIELDS, RINGSIDE, Site
from rosterloom.sources.inputs import read_input
from tests.helpers import assert_rows, make_df, write_inputs
from tests.made_up import make_profile_fetch

LISTING_HTML = """<div class="althelete-total">120 Athletes</div>
<div class="c-listing-athlete-flipcard__front"><img class="image-style-teaser" src="/a.png">
<div class="field field--name-nickname field--type-string field--label-hidden">Storm</div>
<span class="c-listing-athlete__name">Ana</span><span class="c-listing-athlete__record">1-2-3</span>
<div class="field field--name-stats-weight-class field--type-entity-reference
            field--label-hidden field__items">Flyweight</div></div>"""

PROFILE_HTML = """<div class="c-record__promoted"><div class="c-record__promoted-figure">5</div>
<div class="c-record__promoted-text">Streak</div></div>
<dl class="c-overlap__stats"><dt class="c-overlap__stats-text">Landed</dt>
<dd class="c-overlap__stats-value">60</dd></dl>
<div class="c-stat-compare__group-1"><div class="c-stat-compare__number">57%</div>
<div class="c-stat-compare__label">Defense</div></div>
<div class="c-stat-3bar__group"><div class="c-stat-3bar__label">SUB</div>
<div class="c-stat-3bar__value">4 (57%)</div></div>
<div class="c-bio__field"><div class="c-bio__label">Age</div><div class="c-bio__text">30</div></div>
<a class="c-bout__opponent" href="https://site.example/kit">Kit</a>"""

PAGE_HTML = """<html lang="en"><ul><li><a href="/home">Home</a></li></ul><div class="ad">Buy</div>
<h1>Title</h1><p>Text</p><img src="/i.png"><footer>End</footer></html>"""


def test_listing_selectors(spark):
    page = make_df(spark, "html string", LISTING_HTML)
    assert_rows(extract_total(page, RINGSIDE.counter), [(120,)])
    card = ("/a.png", "Storm", "Ana", "Flyweight", "1-2-3")
    assert_rows(extract_cards(page).select(*CARD_FIELDS), [card])


def test_profile_selectors(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, profile_fetches=[make_profile_fetch(1, "ana", PROFILE_HTML)]
    )
    fetches = read_input(spark, data_dir, "profile_fetches")
    cells = {"Streak": "5", "Landed": "60", "Defense": "0.57", "SUB": "4", "Age": "30"}
    assert with_cells(fetches, RINGSIDE.sections).first().cells == cells
    assert extract_page_links(fetches).first().links == ["https://site.example/kit"]


def test_web_page_selectors(spark, tmp_path):
    data_dir = write_inputs(tmp_path, pages=[{"page_id": 1, "html": PAGE_HTML}])
    blocks = web_pages.html_select_blocks(spark, data_dir)
    assert_rows(blocks.select(blocks.columns[-1]), [("Text",), ("Home",), ("Buy",)])
    fields = (1, "Title", "Buy", "End", "en", "/home", "/i.png")
    assert_rows(web_pages.html_first_fields(spark, data_dir), [fields])


def test_site_json_round_trip():
    updated_selector = replace(
        RINGSIDE.card, alternatives=(Selector("li", "new card", "exact"),)
    )
    site = RINGSIDE.with_selectors({"card": updated_selector})
    assert Site.from_dict(json.loads(json.dumps(asdict(site)))) == site
