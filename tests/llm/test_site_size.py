"""What is dropped from a page does not depend on how many pages its site has. All pages are made up for the test."""

from strata.llm.site_style import extract_main_text


def test_same_text_on_small_and_large_sites(spark):
    rows, want = [], {}
    for pages in (2, 3, 12, 60):
        for tag in ("section", "article"):
            for i in range(pages):
                steps = f"<h2>Ingredients</h2><p>flour {i}</p><h2>Method</h2><p>bake {i}</p>"
                key = len(rows)
                rows.append((key, f"http://{tag}{pages}.org/{i}", f"<{tag}>{steps}<div>Home News</div></{tag}>"))
                want[key] = f"Ingredients\nflour {i}\nMethod\nbake {i}" + "\nHome News" * (tag == "article")
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == want
