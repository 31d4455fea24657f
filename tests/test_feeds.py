"""Side feeds and page extraction: SQL checks on the test tables and small hand-built pages."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from lotwise.operators import pages
from lotwise.plans import pages as page_jobs
from lotwise.sources import html


# A made-up result page: a banner without an id, an ad without a title link, a full ad with nested spans and an
# entity, and a short detail list.
RESULT_PAGE = """
<html><body>
<ul class="search-results">
  <li class="banner">Sponsored</li>
  <li data-listing-id="11"><div class="search-title-row"><span class="price-details">PKR 1</span></div></li>
  <li data-listing-id="12">
    <div class="search-title-row">
      <a class="car-name ad-detail-path" href="/a/12"><h3>Kestrel <span>1.3</span><br>VX &amp; Co for Sale</h3></a>
      <div class="price-details generic dark-grey"> PKR 28.5 <span>lacs</span></div>
    </div>
    <ul class="search-vehicle-info-2"><li>2019</li><li>45,000 <b>km</b></li><li>Petrol</li><li>1300 cc</li>
      <li>Manual</li></ul>
    <ul class="search-vehicle-info fs13"><li>Lahore</li><li>other</li></ul>
    <div class="search-bottom clearfix"><div class="pull-left dated">Updated 2 hours ago</div></div>
  </li>
  <li data-listing-id="13">
    <a class="car-name ad-detail-path" href="/a/13">Lumen for Sale</a>
    <ul class="search-vehicle-info-2"><li>2020</li></ul>
  </li>
</ul>
<a rel="next" href="?page=3">Next &rsaquo;</a>
<a rel="next" href="?page=9">Last</a>
</body></html>
"""


def test_listing_ads_follow_the_page_layout():
    ads = {a["listing_id"]: a for a in html.listing_ads(RESULT_PAGE)}
    assert set(ads) == {"12", "13"}
    full = ads["12"]
    assert full["pos"] == 1
    assert full["title"] == "Kestrel 1.3 VX & Co"
    assert full["price"] == "PKR 28.5 lacs"
    assert full["color"] == "generic dark grey"
    assert (full["year"], full["mileage"], full["fuel"], full["engine"], full["transmission"]) == (
        "2019", "45,000km", "Petrol", "1300 cc", "Manual")
    assert full["city"] == "Lahore"
    assert full["last_updated"] == "Updated 2 hours ago"
    short = ads["13"]
    assert short["pos"] == 2 and short["year"] == "2020" and short["mileage"] == "" and short["price"] == ""


def test_ads_of_a_large_batch_of_pages_come_out_in_small_ones():
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(2000)), "body_type": ["SUV"] * 2000, "html": [RESULT_PAGE] * 1999 + [None]})
    sizes = [b.num_rows for b in pages._ads(iter([batch]))]
    assert sum(sizes) == 2 * 1999 and max(sizes) <= pages.ROWS_AT_ONCE + 2


def test_page_jobs_on_made_up_pages(spark, scratch):
    rows = [
        (1, "https://autos.example/used-cars/bt_suv/?page=2", "SUV", dt.datetime(2025, 3, 9, 8), RESULT_PAGE),
        (2, "https://autos.example/used-cars/bt_suv/?page=2", "SUV", dt.datetime(2025, 3, 9, 9), RESULT_PAGE),
        (3, "https://autos.example/used-cars/bt_suv/", "SUV", dt.datetime(2025, 3, 9, 7), "<html>Error 502</html>"),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, body_type string, fetched_at timestamp_ntz, html string")
    links = {r["page_id"]: r["next_url"] for r in pages.next_page_links(df).collect()}
    assert links == {1: "https://autos.example/used-cars/bt_suv/?page=3", 2: "https://autos.example/used-cars/bt_suv/?page=3"}
    staged = page_jobs.stage_pages(spark, df, f"{scratch}/stage").orderBy("listing_id").collect()
    assert [r["listing_id"] for r in staged] == ["12", "13"]
    assert staged[1]["mileage"] == "" and staged[0]["title"] == "Kestrel 1.3 VX & Co"
    with pytest.raises(page_jobs.EmptyStage):
        page_jobs.stage_pages(spark, df.where("page_id = 3"), f"{scratch}/empty")


# A made-up index page and dataset page.
INDEX_PAGE = """
<div id="browesBTSlider"><ul class="browse-listing">
  <li><a href="/used-cars/bt_sedan/" title="Sedan">Sedan</a></li>
  <li><a href="https://autos.example/used-cars/bt_suv/" title="SUV">SUV</a></li>
</ul></div>
<ul class="browse-listing"><li><a href="/elsewhere/" title="Sedan Deals">x</a></li></ul>
"""
DATASET_PAGE = """
<div class="resource-actions"><a href="files/report.pdf">pdf</a><a href="files/data.csv?x=1">q</a>
<a href="files/data.csv">csv</a></div><a href="/outside.csv">o</a>
"""


def test_link_jobs_on_made_up_pages(spark):
    df = spark.createDataFrame(
        [(1, "https://autos.example/", dt.datetime(2025, 3, 1), INDEX_PAGE),
         (2, "https://open.example/dataset/x/", dt.datetime(2025, 3, 1), DATASET_PAGE)],
        "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    )
    cats = [(r["body_type"], r["url"]) for r in pages.category_links(df).collect()]
    assert cats == [("Sedan", "https://autos.example/used-cars/bt_sedan/")]
    csv = [(r["page_id"], r["csv_url"]) for r in pages.csv_resource_links(df).collect()]
    assert csv == [(2, "https://open.example/dataset/x/files/data.csv")]


# A made-up fuel-price page: a product in other case, a spaced price, a repeated product (the last row wins).
FUEL_PAGE = """
<section class="accordSec"><table class="uk-table"><tbody>
<tr><td>PREMIER EURO 5</td><td>Rs.250.00/Ltr</td><td>Effective From: March 16, 2025</td></tr>
<tr><td>Premier Euro 5</td><td>Rs.1/Ltr</td></tr>
<tr><td> HI-CETANE DIESEL EURO 5 </td><td>Rs. 255.10 /Ltr</td></tr>
<tr><td>PREMIER EURO 5</td><td>Rs.252.63/Ltr</td></tr>
<tr><td>only one cell</td></tr>
</tbody></table></section>
"""
