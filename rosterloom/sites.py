"""Directory site configuration: page URLs and the selectors used to extract data."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substr, when

from rosterloom.functions.markup import Selector

CARD_FIELDS = ("img", "nick_name", "name", "weight_class", "record")
_SECTION_PARTS = ("container", "label", "value")


@dataclass(frozen=True)
class Section:
    """A part of a profile page that lists labels and values in repeated containers.

    ``rule`` controls value parsing: ``text`` leaves it unchanged, ``percent`` converts percentages
    to fractions, and ``first_token`` keeps the text before the first space.
    """

    name: str
    container: Selector
    label: Selector
    value: Selector
    rule: Literal["text", "percent", "first_token"] = "text"


@dataclass(frozen=True)
class Site:
    """The URLs, selectors and request concurrency limits of one directory site.

    If two sections contain the same label, the later one in ``sections`` takes precedence.
    """

    listing_url: str
    profile_base: str
    counter: Selector
    card: Selector
    card_fields: Mapping[str, Selector]
    sections: tuple[Section, ...]
    opponent_link: Selector
    page_size: int = 11
    max_open_listings: int = 10
    max_open_profiles: int = 100

    @classmethod
    def from_dict(cls, fields: Mapping) -> "Site":
        """Deserialize ``dataclasses.asdict`` output, including after a JSON round trip."""

        def parse_selector(spec: Mapping) -> Selector:
            return Selector(
                **{
                    **spec,
                    "alternatives": tuple(map(parse_selector, spec["alternatives"])),
                }
            )

        def parse_section(spec: Mapping) -> Section:
            return Section(
                **{
                    **spec,
                    **{part: parse_selector(spec[part]) for part in _SECTION_PARTS},
                }
            )

        nested = {
            name: parse_selector(fields[name])
            for name in ("counter", "card", "opponent_link")
        }
        nested["card_fields"] = {
            name: parse_selector(spec) for name, spec in fields["card_fields"].items()
        }
        nested["sections"] = tuple(map(parse_section, fields["sections"]))
        return cls(**{**fields, **nested})

    def slug_of(self, url: str = "url") -> Column:
        """Extract the slug from a profile URL, or return null for any other URL."""
        slug = substr(url, lit(len(self.profile_base) + 1))
        return when(col(url).startswith(self.profile_base), slug)

    def selectors(self, kind: Literal["listing", "profile"]) -> dict[str, Selector]:
        """Return the selectors that extract table data from one kind of page, keyed by name."""
        if kind == "listing":
            return {"counter": self.counter, "card": self.card, **self.card_fields}
        return {
            f"{section.name}_{part}": getattr(section, part)
            for section in self.sections
            for part in _SECTION_PARTS
        }

    def with_selectors(self, overrides: Mapping[str, Selector]) -> "Site":
        """Return a copy with the given selectors overridden, named as in :meth:`selectors`."""
        selectors = self.selectors("listing") | self.selectors("profile")
        if unknown := overrides.keys() - selectors.keys():
            raise ValueError(f"unknown selectors: {sorted(unknown)}")
        selectors.update(overrides)
        return replace(
            self,
            counter=selectors["counter"],
            card=selectors["card"],
            card_fields={name: selectors[name] for name in self.card_fields},
            sections=tuple(
                replace(
                    section,
                    **{
                        part: selectors[f"{section.name}_{part}"]
                        for part in _SECTION_PARTS
                    },
                )
                for section in self.sections
            ),
        )


# Tags and class names match the athlete directory's markup exactly, including misspellings.
RINGSIDE = Site(
    listing_url="https://ringside.example/athletes/all?listing={listing_id}&page={page_no}",
    profile_base="https://ringside.example/athlete/",
    counter=Selector("div", "althelete-total"),
    card=Selector("div", "c-listing-athlete-flipcard__front"),
    card_fields={
        "img": Selector("img", "image-style-teaser", attr="src"),
        "nick_name": Selector(
            "div",
            "field field--name-nickname field--type-string field--label-hidden",
            "exact",
        ),
        "name": Selector("span", "c-listing-athlete__name"),
        "weight_class": Selector(
            "div",
            "field field--name-stats-weight-class field--type-entity-reference field--label-hidden field__items",
            "exact",
        ),
        "record": Selector("span", "c-listing-athlete__record"),
    },
    sections=(
        Section(
            "records",
            container=Selector("div", "c-record__promoted"),
            label=Selector("div", "c-record__promoted-text"),
            value=Selector("div", "c-record__promoted-figure"),
        ),
        Section(
            "accuracy",
            container=Selector("dl", "c-overlap__stats"),
            label=Selector("dt", "c-overlap__stats-text"),
            value=Selector("dd", "c-overlap__stats-value"),
        ),
        Section(
            "stats",
            container=Selector("div", "c-stat-compare__group", "regex"),
            label=Selector("div", "c-stat-compare__label"),
            value=Selector("div", "c-stat-compare__number"),
            rule="percent",
        ),
        Section(
            "wins",
            container=Selector("div", "c-stat-3bar__group"),
            label=Selector("div", "c-stat-3bar__label"),
            value=Selector("div", "c-stat-3bar__value"),
            rule="first_token",
        ),
        Section(
            "meta",
            container=Selector("div", "c-bio__field"),
            label=Selector("div", "c-bio__label"),
            value=Selector("div", "c-bio__text"),
        ),
    ),
    opponent_link=Selector("a", "c-bout__opponent", attr="href"),
)
