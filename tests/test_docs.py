"""Check that the documentation stays in sync with the library."""

import inspect
import re
from pathlib import Path

from reelmine.queries.catalog import QUERIES


def test_every_query_is_listed_with_its_summary():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {inspect.getdoc(query).splitlines()[0]} |" in page


def test_readme_example_runs(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    ratings = [
        f"{user},{movie},{1 + user * movie % 5}"
        for user in range(5)
        for movie in range(6)
    ]
    for name, rows in (("ratings.csv", ratings), ("test_pairs.csv", ["1,2"])):
        (tmp_path / name).write_text("\n".join(["userId,movieId,rating", *rows]))
        example = example.replace(f'"{name}"', repr(str(tmp_path / name)))
    exec(example, {"spark": spark})
    assert {"rmse", "community"} <= set(re.findall(r"\w+", capsys.readouterr().out))
