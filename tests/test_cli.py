"""End-to-end CLI tests, from CSV input to report output. Malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest

from reelmine import cli
from reelmine.queries.prediction_sql import ITEM_CF_REFRESHED_SCORES
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.frames import read_parts
from tests.test_graphs import TWO_CLUSTERS
from tests.test_prediction import RATINGS

BASKETS = {
    1: [1, 2, 3],
    2: [1, 2, 3, 4],
    3: [1, 2, 3, 5],
    4: [1, 2, 4],
    5: [3, 4],
    6: [5],
}
BASKET_RATINGS = [
    (user, movie, 3) for user, movies in BASKETS.items() for movie in movies
]
# The two users on each edge co-rate three movies that are unique to that edge.
GRAPH_RATINGS = [
    (user, 3 * edge_index + movie, 4)
    for edge_index, edge in enumerate(TWO_CLUSTERS)
    for user in edge
    for movie in range(3)
]


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command with an output path appended; return its summary lines and that path."""

    def run_command(*args):
        cli.main([*map(str, args), f"{tmp_path}/out"])
        return capsys.readouterr().out.splitlines(), tmp_path / "out"

    return run_command


@pytest.fixture
def write_csv(tmp_path):
    def write(rows, name="ratings.csv", header="userId,movieId,rating,timestamp"):
        lines = [header, *(",".join(map(str, row)) for row in rows)]
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
        return tmp_path / name

    return write


def test_movie_means(run, write_csv, tmp_path):
    write_csv([(1, 10, 4), (2, 10, 3), ("guest", 9, 1), (1, 9, "n/a")])
    summary, output = run("movie-means", tmp_path)
    assert (summary, read_parts(output)) == (["Unparsable lines: 1"], "9,1.0\n10,3.5\n")
    assert pq.read_table(f"{output}_rejected")["raw_line"].to_pylist() == ["1,9,n/a"]


def test_tag_means(run, write_csv, tmp_path):
    write_csv([(1, 1, 4), (1, 2, 2)])
    write_csv(
        [(1, 1, "Zoo"), (1, 2, "café"), (1, 2, '"a, b"')],
        "tags.csv",
        "userId,movieId,tag",
    )
    _, output = run("tag-means", tmp_path)
    assert read_parts(output) == 'tag,rating_avg\ncaf?,2.0\nZoo,4.0\n"""a",2.0\n'
    run("tag-means", "--decode-tags", tmp_path)
    assert read_parts(output) == 'tag,rating_avg\ncafé,2.0\n"a, b",2.0\nZoo,4.0\n'


@pytest.mark.parametrize(
    ("by", "pairs"),
    [("user", "(1, 2), (1, 3), (2, 3)"), ("movie", "(1, 2), (1, 3), (2, 3), (2, 4)")],
)
def test_frequent_sets(run, write_csv, by, pairs):
    _, output = run("frequent-sets", by, write_csv(BASKET_RATINGS), 3)
    assert read_parts(output) == f"(1), (2), (3), (4)\n\n{pairs}\n\n(1, 2, 3)\n"


def test_item_cf(run, write_csv):
    test_pairs = write_csv([(5, 70), (5, 60), (6, 60)], "test.csv", "userId,movieId")
    summary, output = run("item-cf", write_csv(RATINGS), test_pairs)
    lines = [line[:12] for line in read_parts(output).splitlines()[1:]]
    assert lines == ["5,60,3.53333", "5,70,3.53333"]
    assert summary[:5] == [
        ">=0 and <1: 1",
        ">=1 and <2: 0",
        ">=2 and <3: 1",
        ">=3 and <4: 0",
        ">=4: 0",
    ]
    assert summary[5].startswith("RMSE = 1.91731")


def test_als(run, write_csv):
    test_pairs = write_csv(
        [(6, 60), (5, 70), (5, 60), (9, 10)], "test.csv", "userId,movieId"
    )
    summary, output = run("als", "--iterations", 2, write_csv(RATINGS), test_pairs)
    header, *lines = [line.split(",") for line in read_parts(output).splitlines()]
    assert header == ["UserId", "MovieId", "Pred_rating"]
    assert [line[:2] for line in lines] == [["5", "60"], ["5", "70"], ["6", "60"]]
    assert lines[0][2] == lines[1][2]
    assert sum(int(line.split(": ")[1]) for line in summary[:5]) == 3


def test_saved_model_is_reused_by_later_runs(run, write_csv, tmp_path):
    ratings = write_csv(RATINGS)
    model = tmp_path / "model"
    cli.main(
        ["train-model", "--rank", "2", "--iterations", "2", str(ratings), str(model)]
    )
    _, output = run(
        "score-pairs", model, write_csv([(6, 20), (9, 20)], "pairs.csv", "user,movie")
    )
    scores = {row["user_id"]: row for row in pq.read_table(output).to_pylist()}
    assert scores[9]["outcome"] == "cold"

    run("recommend", "--min-raters", 2, model, ratings)
    recommendations = {
        row["movie_id"]: row for row in pq.read_table(output).to_pylist()
    }
    assert sorted(recommendations) == [20, 30, 40, 50]
    assert recommendations[20]["score"] == pytest.approx(scores[6]["raw_score"])


@pytest.mark.parametrize("options", [[], ["--minhash"]])
def test_similar_movies(run, write_csv, options):
    _, output = run("similar-movies", *options, write_csv(BASKET_RATINGS))
    assert read_parts(output) == "1, 2, 1.0\n1, 3, 0.6\n2, 3, 0.6\n"


def test_betweenness(run, write_csv):
    _, output = run("betweenness", write_csv(GRAPH_RATINGS))
    scores = [5.0, 1.0, 5.0, 12.0, 4.5, 4.0, 4.5, 1.5, 1.5]
    expected = [f"({a},{b},{score})" for (a, b), score in zip(TWO_CLUSTERS, scores)]
    assert read_parts(output).splitlines() == expected


def test_estimated_betweenness(run, write_csv):
    _, output = run("estimate-betweenness", write_csv(GRAPH_RATINGS))
    assert read_parts(output).splitlines()[2:5] == [
        "(2,3,5.0)",
        "(2,4,12.0)",
        "(4,5,4.5)",
    ]


def test_link_suggestions(run, write_csv):
    _, output = run("suggest-links", "--limit", 1, write_csv(GRAPH_RATINGS))
    suggestions = {
        row["user_id"]: row["suggested_id"] for row in pq.read_table(output).to_pylist()
    }
    assert suggestions == {1: 4, 2: 5, 3: 4, 4: 1, 5: 7, 6: 2, 7: 5}


@pytest.mark.parametrize(
    ("method", "alone"),
    [("divisive", []), ("modularity", []), ("structural", ["[10]"])],
)
def test_communities(run, write_csv, method, alone):
    summary, output = run(
        f"{method}-communities", write_csv([*GRAPH_RATINGS, (10, 1, 2)])
    )
    assert read_parts(output).splitlines() == ["[1,2,3]", "[4,5,6,7]", *alone]
    assert summary == [f"#Communities: {2 + len(alone)}"]


def test_ingest_is_idempotent(run, write_csv):
    input_path = write_csv([(1, 2, 3), (1, 2, 3), (1, "x", 3)])
    for _ in range(2):
        assert run("ingest", "ratings", input_path)[0] == [
            "Accepted: 2",
            "Quarantined: 1",
        ]


def test_merge_ratings(run, odd_dir):
    ratings = f"{odd_dir}/ratings.parquet"
    feed = f"{odd_dir}/rating_feed.parquet"
    assert run("merge-ratings", ratings, feed)[0] == ["Movies refreshed: 12"]


def test_refreshed_weights_are_reused_by_later_runs(run, odd_dir, tmp_path):
    ratings, feed, pairs = (
        f"{odd_dir}/{name}.parquet" for name in ("ratings", "rating_feed", "test_pairs")
    )
    with pytest.raises(FileNotFoundError, match="no weights"):
        run("score-by-weights", tmp_path / "store", pairs)
    cli.main(["refresh-weights", ratings, feed, f"{tmp_path}/store"])
    summary, output = run("score-by-weights", tmp_path / "store", pairs)
    assert summary[0].startswith("Pairs affected: ")
    assert_same_rows(pq.read_table(output), run_sql(ITEM_CF_REFRESHED_SCORES, odd_dir))


def test_stream(run, odd_dir):
    _, output = run("stream", "movie-means", f"{odd_dir}/rating_feed*")
    assert len(pq.read_table(output / "movie_means")) == 12
    with pytest.raises(ValueError, match="needs a fixed table"):
        run("stream", "tag-means", odd_dir)


def test_query(run, odd_dir):
    assert run("query", "ratings_audit", odd_dir)[0] == ["Rows: 9"]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: reelmine {command}" in capsys.readouterr().out
