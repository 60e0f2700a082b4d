import re
from collections import Counter
from datetime import datetime

import pytest
from capcurve.queries import extraction
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_raw_rows, values


def make_pages(spark, kind: str, *html_pages, year: int = 2020):
    """Build a DataFrame of synthetic pages, numbered from 1 within a single paginated list."""
    fetched_at = datetime(2026, 1, 1)
    rows = [
        (n, kind, year, 1, n, fetched_at, f"page{n}", html)
        for n, html in enumerate(html_pages, start=1)
    ]
    return make_df(spark, rows, "scraped_pages")


def make_player_row(slug: str, cells: str = "") -> str:
    return f'<tr><td data-stat="player"><a href="/players/{slug}.html">Jay Doe</a>*</td>{cells}</tr>'


def make_salary_page(*names: str) -> str:
    return (
        "<table>"
        + "".join(f"<tr><td>1<td>{name}<td>Otters<td>$1,000" for name in names)
        + "</table>"
    )


def test_season_stats_match_reference_parser(spark, medium):
    assert_same_rows(
        extraction.extract_season_stats(spark, medium), brute_force.rating_rows(medium)
    )


def test_stat_cells_match_reference_parser(spark, medium):
    expected = []
    for row in brute_force.extract_player_rows(medium, "advanced"):
        for stat in row["cells"].keys() - {"ranker", "player"}:
            text = row["cells"][stat]
            parsed = ("text", None, text)
            if stat not in ("pos", "team_id", "awards") and re.fullmatch(
                r"[-+.,0-9]*", text
            ):
                number = float(text.replace(",", "")) if text else None
                parsed = (
                    "float" if "." in text else "int" if text else "empty",
                    number,
                    None,
                )
            row_key = {name: row[name] for name in ("page_id", "row_no", "bref_id")}
            expected.append(
                row_key
                | dict(
                    zip(
                        ("stat", "value_type", "number_value", "text_value"),
                        (stat, *parsed),
                    )
                )
            )
    assert_same_rows(extraction.extract_stat_cells(spark, medium), expected)


def test_contracts_match_reference_parser(spark, medium):
    expected = []
    for row in brute_force.extract_player_rows(medium, "contracts"):
        cells = row.pop("cells")
        amounts = {
            name: (
                int(re.sub(r"\D", "", cells[stat]))
                if re.fullmatch(r"\$[0-9,]+", cells.get(stat, ""))
                else None
            )
            for name, stat in (
                ("salary", "y1"),
                ("next_salary", "y2"),
                ("guaranteed", "remain_gtd"),
            )
        }
        expected.append(row | {"team": cells.get("team_id")} | amounts)
    assert_same_rows(extraction.extract_contracts(spark, medium), expected)


def test_payroll_matches_reference_parser(spark, medium):
    assert_same_rows(
        extraction.extract_payroll(spark, medium), brute_force.payroll_cells(medium)
    )


def test_salary_lists_match_reference_parser(spark, medium):
    salaries_df = extraction.extract_salary_pages(spark, medium)
    expected = [
        row
        for page in brute_force.read_pages(medium, "salaries")
        for row in brute_force.salary_lines(page)
    ]
    assert_same_rows(
        salaries_df,
        [{name: row[name] for name in salaries_df.columns} for row in expected],
    )
    assert_same_rows(
        extraction.union_salary_pages(spark, medium),
        brute_force.combine_salary_lines(medium),
    )


@pytest.fixture(scope="module")
def records_per_page(medium) -> Counter:
    rows = brute_force.extract_player_rows(
        medium, "advanced"
    ) + brute_force.extract_player_rows(medium, "contracts")
    rows += [cell for cell in brute_force.payroll_cells(medium) if cell["col_no"] == 1]
    rows += [
        row
        for page in brute_force.read_pages(medium, "salaries")
        for row in brute_force.salary_lines(page)
    ]
    return Counter(row["page_id"] for row in rows)


def test_pages_without_records_are_reported_as_errors(spark, medium, records_per_page):
    page_ids = {page["page_id"] for page in read_raw_rows(medium, "scraped_pages")}
    assert values(extraction.page_errors(spark, medium), "page_id") == sorted(
        page_ids - records_per_page.keys()
    )


def test_landing_counts_reconcile_with_source_pages_and_records(
    spark, medium, records_per_page
):
    counts_by_folder = {}
    for dataset, kind in (
        ("advanced_stats", "advanced"),
        ("contracts", "contracts"),
        ("payroll", "payroll"),
    ):
        for page in brute_force.read_pages(medium, kind):
            season = brute_force.season_from_end_year(page["season_end_year"])
            folder = str(page["fetched_at"].year) if kind == "payroll" else season
            counts_by_folder.setdefault((dataset, folder), []).append(
                records_per_page[page["page_id"]]
            )
    summary = extraction.land_static_sources(spark, medium)
    assert values(summary, *summary.columns) == sorted(
        (*key, len(n), n.count(0), sum(n)) for key, n in counts_by_folder.items()
    )
