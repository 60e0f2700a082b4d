"""Brute-force reference implementations of steps that SQL cannot express, used to verify the Spark jobs."""

import html
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction
from functools import cache
from pathlib import PurePosixPath

from tests.support import read_raw_rows


def normalize_name_key(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", (name or "").lower())
    combining_marks = {
        ord(char): None for char in decomposed if unicodedata.combining(char)
    }
    normalized = re.sub(
        r"\s+", " ", decomposed.translate(combining_marks).replace(".", "")
    ).strip()
    return re.sub(r"(^| )(iv|iii|ii|jr|sr)$", "", normalized)


def similarity_ratio(a: str, b: str) -> Fraction:
    lcs_lengths = [0] * (len(b) + 1)
    for char_a in a:
        prev_lengths, lcs_lengths = lcs_lengths, [0]
        for j, char_b in enumerate(b):
            lcs_lengths.append(
                prev_lengths[j] + 1
                if char_a == char_b
                else max(prev_lengths[j + 1], lcs_lengths[-1])
            )
    return Fraction(200 * lcs_lengths[-1], len(a) + len(b))


def has_comparable_length(a: str, b: str) -> bool:
    return 2 * max(len(a), len(b)) < 3 * min(len(a), len(b))


def score(a: str, b: str) -> Fraction:
    """Return the similarity score of two keys of comparable length, as an exact fraction."""
    tokens_a = set(a.split())
    tokens_b = set(b.split())
    common_tokens = sorted(tokens_a & tokens_b)
    common, left, right = (
        " ".join(common_tokens + sorted(diff))
        for diff in ((), tokens_a - tokens_b, tokens_b - tokens_a)
    )
    token_sort_pair = (" ".join(sorted(a.split())), " ".join(sorted(b.split())))
    token_score = max(
        similarity_ratio(*pair)
        for pair in (token_sort_pair, (common, left), (common, right), (left, right))
    )
    return max(similarity_ratio(a, b), token_score * Fraction(95, 100))


def find_best_match(key: str, candidates, scorer=score) -> tuple:
    """Return ``(score, key)`` for the best candidate of comparable length, breaking ties by smallest key."""
    scores = [
        (scorer(key, candidate), candidate)
        for candidate in sorted(candidates)
        if has_comparable_length(key, candidate)
    ]
    return max(scores, key=lambda entry: entry[0], default=(0, None))


@cache
def name_index(folder: str) -> dict[str, list[str]]:
    bref_id_by_nba_id = {
        row["nba_id"]: row["bref_id"] for row in read_raw_rows(folder, "player_ids")
    }
    index = defaultdict(set)
    for row in read_raw_rows(folder, "raw_players"):
        key = normalize_name_key(f"{row['first_name'] or ''} {row['last_name'] or ''}")
        if key and row["player_id"] in bref_id_by_nba_id:
            index[key].add(bref_id_by_nba_id[row["player_id"]])
    return {key: sorted(bref_ids) for key, bref_ids in index.items()}


@cache
def link(folder: str, name: str | None) -> dict:
    """Resolve a player name to a ``bref_id`` with match details, or give the reason it is unmatched."""
    index = name_index(folder)
    key = normalize_name_key(name)
    overrides = [
        (row["line_id"], row["bref_id"])
        for row in read_raw_rows(folder, "name_overrides")
        if name is not None and row["espn_name"] == name and row["bref_id"] is not None
    ]
    if overrides:
        result = (max(overrides)[1], "manual_override", 1.0, None)
    elif key in index:
        is_unique = len(index[key]) == 1
        ambiguous_reason = f"ambiguous_exact:{','.join(index[key])}"
        result = (
            (index[key][0], "exact_normalized", 0.99, None)
            if is_unique
            else (None, None, None, ambiguous_reason)
        )
    elif not key or not index:
        result = (None, None, None, "no_candidates")
    else:
        best_score, best_key = find_best_match(key, index)
        result = (None, None, None, "fuzzy_low")
        if best_score >= 92 and len(index[best_key]) == 1:
            result = (
                index[best_key][0],
                f"fuzzy_{int(best_score)}",
                int(best_score * 10 + Fraction(1, 2)) / 1000,
                None,
            )
    return dict(zip(("bref_id", "match_method", "match_confidence", "reason"), result))


def season_from_end_year(year: int) -> str:
    return f"{year - 1}-{year % 100:02d}"


def _find_elements(tag: str, markup: str) -> list[tuple[str, str]]:
    """Return the attributes and inner HTML of each ``tag`` element. Assumes well-formed markup."""
    return re.findall(rf"(?is)<{tag}\b([^>]*)>(.*?)</{tag}>", markup)


def _get_attribute(name: str, attributes: str) -> str:
    match = re.search(rf"""(?i)\b{name}=["']([^"']*)""", attributes)
    return html.unescape(match[1]) if match else ""


def _pieces(markup: str) -> list[str]:
    return [html.unescape(text_node) for text_node in re.split("<[^>]*>", markup)]


def _extract_text(markup: str) -> str:
    return "".join(text_node.strip() for text_node in _pieces(markup))


def _find_tables(page: dict, commented: bool = False) -> list[tuple[str, str]]:
    markup = re.sub(r"(?is)<script.*?</script>", "", page["html"] or "")
    return _find_elements(
        "table", markup if commented else re.sub(r"(?s)<!--.*?-->", "", markup)
    )


def read_pages(folder: str, page_kind: str) -> list[dict]:
    return [
        page
        for page in read_raw_rows(folder, "scraped_pages")
        if page["page_kind"] == page_kind
    ]


def extract_player_rows(folder: str, page_kind: str) -> list[dict]:
    """Extract the rows with a player link from stats or contract pages, with cells keyed by ``data-stat``."""
    records = []
    for page in read_pages(folder, page_kind):
        tables = _find_tables(page) + (
            _find_tables(page, commented=True) if page_kind == "advanced" else []
        )
        candidate_tables = [
            body
            for attributes, body in tables
            if _get_attribute("id", attributes) == page_kind
        ]
        candidate_tables += [body for _, body in tables if page_kind == "contracts"]
        if not candidate_tables:
            continue
        bodies = [
            body for _, body in _find_elements("tbody", candidate_tables[0])
        ] or candidate_tables
        for row_no, (attributes, row) in enumerate(
            _find_elements("tr", bodies[0]), start=1
        ):
            cells = {
                _get_attribute("data-stat", a): content
                for a, content in _find_elements("t[dh]", row)
            }
            links = [
                (_get_attribute("href", a), _extract_text(text))
                for a, text in _find_elements("a", cells.get("player", row))
            ]
            if page_kind == "contracts" and "player" not in cells:
                links = [entry for entry in links if "/players/" in entry[0]]
            if links and "thead" not in _get_attribute("class", attributes).split():
                href, name = links[0]
                slug_match = re.search(r"/players/([a-z]/[a-z0-9]+)\.html", href)
                records.append(
                    {
                        "page_id": page["page_id"],
                        "row_no": row_no,
                        "season": season_from_end_year(page["season_end_year"]),
                        "bref_id": (
                            slug_match[1] if slug_match else PurePosixPath(href).stem
                        ),
                        "player_name": name or _extract_text(cells.get("player", "")),
                        "player_href": href,
                        "cells": {
                            stat: _extract_text(content)
                            for stat, content in cells.items()
                            if stat
                        },
                    }
                )
    return records


def rating_rows(folder: str) -> list[dict]:
    def parse_stat(row: dict, stat: str, numeric_type: type):
        try:
            return numeric_type(row["cells"].get(stat, "").replace(",", ""))
        except ValueError:
            return None

    return [
        {
            name: row[name]
            for name in ("page_id", "row_no", "season", "bref_id", "player_name")
        }
        | {"games_played": parse_stat(row, "games", int)}
        | {
            stat: parse_stat(row, stat, float)
            for stat in ("ws", "ws_per_48", "vorp", "bpm")
        }
        for row in extract_player_rows(folder, "advanced")
    ]


def payroll_cells(folder: str) -> list[dict]:
    records = []
    for page in read_pages(folder, "payroll"):
        rows = [
            row
            for _, table in _find_tables(page)
            for row in _find_elements("tr", table)
        ]
        team_rows = [
            (n, row)
            for n, (a, row) in enumerate(rows, start=1)
            if n > 2 and "thead" not in a
        ]
        if any("ranker" not in row for _, row in team_rows):
            continue
        for row_no, row in team_rows:
            header_cell_pairs = zip(
                _find_elements("th", rows[1][1]),
                _find_elements("th", row)[:1] + _find_elements("td", row),
            )
            records += [
                {
                    "page_id": page["page_id"],
                    "row_no": row_no,
                    "col_no": col_no,
                    "fetch_year": page["fetched_at"].year,
                    "header": "".join(_pieces(header)),
                    "cell_text": "".join(_pieces(cell)),
                }
                for col_no, ((_, header), (_, cell)) in enumerate(
                    header_cell_pairs, start=1
                )
            ]
    return records


def salary_lines(page: dict) -> list[dict]:
    records = []
    for row_no, (_, row) in enumerate(
        _find_elements("tr", (_find_tables(page) or [("", "")])[0][1]), start=1
    ):
        cell_texts = [
            " ".join("".join(_pieces(cell)).split())
            for _, cell in _find_elements("t[dh]", row)
        ]
        if (
            len(cell_texts) == 4
            and cell_texts[0].isdecimal()
            and re.fullmatch("[$,0-9]*[0-9]", cell_texts[3])
        ):
            name, comma, position = cell_texts[1].rpartition(",")
            records.append(
                {
                    "season_end_year": page["season_end_year"],
                    "player_name": name.strip() if comma else position,
                    "salary_rank": int(cell_texts[0]),
                    "pos": position.strip() if comma else None,
                    "team": cell_texts[2],
                    "salary": int(re.sub("[$,]", "", cell_texts[3])),
                    **{
                        column: page[column]
                        for column in ("listing_id", "page_no", "page_id")
                    },
                    "row_no": row_no,
                }
            )
    return records


def combine_salary_lines(folder: str) -> list[dict]:
    """Return the first salary record per player and season, in source order. A listing ends at its first empty page."""
    pages = [
        page for page in read_pages(folder, "salaries") if 1 <= page["page_no"] <= 20
    ]
    empty_page_keys = {
        (p["listing_id"], p["season_end_year"], p["page_no"])
        for p in pages
        if not salary_lines(p)
    }
    records_by_key = {}
    for page in sorted(
        pages, key=lambda p: (p["listing_id"], p["page_no"], p["page_id"])
    ):
        page_keys = {
            (page["listing_id"], page["season_end_year"], n + 1)
            for n in range(page["page_no"])
        }
        for record in (
            salary_lines(page) if page_keys.isdisjoint(empty_page_keys) else ()
        ):
            records_by_key.setdefault(
                (record["player_name"], record["season_end_year"]), record
            )
    return list(records_by_key.values())
