"""Co-rating graph and community detection queries.

Unless noted otherwise, the vertices are film-club members, and an edge connects two users who
have rated at least three of the same movies.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import graphs as graph_jobs
from reelmine.operators.graph import (
    adjacency,
    agglomerative,
    betweenness,
    bisection,
    bridges,
    closeness,
    components,
    corating,
    divisive,
    forest,
    modularity,
    profiles,
    search,
    structural,
)
from reelmine.plans.staging import materialize, scratch_path
from reelmine.queries.inputs import cinema_graph, club_edges, club_graph, club_users
from reelmine.sources import layouts, writers
from reelmine.sources.tables import read_table, table_path

DENSITY_THRESHOLDS = (1, 2, 3, 5, 10)
SWEEP_PERCENTS = (40, 60, 75, 90)
LANDMARKS = 16


def corating_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edges and their shared movie counts to Parquet."""
    return writers.write_parquet(
        club_edges(spark, data_dir), scratch_path(spark, "edges")
    )


def corating_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's adjacency list and degree, including isolated users."""
    return _rename_id_to_user_id(
        adjacency.adjacency(club_users(spark, data_dir), club_edges(spark, data_dir))
    )


def corating_neighbor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cinema subscriber's neighbors in ascending order, in pages of 1000."""
    return _rename_id_to_user_id(
        adjacency.paged_adjacency(*cinema_graph(spark, data_dir))
    )


def user_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cinema subscriber's component and estimated mean distance to its other users."""
    return _rename_id_to_user_id(
        closeness.mean_distances(*cinema_graph(spark, data_dir))
    )


def corating_density_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate graph density for the full rating history at five shared-movie thresholds."""
    return corating.estimate_density(
        read_table(spark, data_dir, "ratings"), DENSITY_THRESHOLDS
    )


def corating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's connected component and its size."""
    labels = components.label_all_vertices(
        club_users(spark, data_dir), club_edges(spark, data_dir)
    )
    return _rename_id_to_user_id(components.with_component_size(labels))


def tagger_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking users who tagged the same movie."""
    tags = read_table(spark, data_dir, "movie_tags").where("user_id IS NOT NULL")
    return components.shared_movie_components(tags)


def reachable_after_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all edges with exactly three shared movies and check endpoint reachability."""
    edges = club_edges(spark, data_dir)
    is_min_weight = f"shared_movies = {corating.MIN_SHARED}"
    return components.check_reachability(
        edges.where(f"NOT {is_min_weight}"), edges.where(is_min_weight)
    )


def corating_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridges (edges whose removal splits a component) with the users on each side."""
    return bridges.bridges(club_graph(spark, data_dir))


def bfs_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-isolated user's BFS depth from their component's highest-degree vertex."""
    graph = club_graph(spark, data_dir)
    levels = search.bfs_levels(graph, materialize(search.best_connected(graph)))
    return levels.selectExpr("id AS user_id", "root AS root_id", "depth", "parents")


def cinema_landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cinema subscriber's distance and next hop to every reachable landmark.

    The landmarks are the 16 highest-degree vertices of each component.
    """
    graph = components.ComponentGraph.of(cinema_graph(spark, data_dir)[1])
    distances = search.distances(
        graph, materialize(search.best_connected(graph, LANDMARKS))
    )
    return distances.toDF("landmark_id", "user_id", "distance", "next_count", "next_id")


def cinema_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a maximum spanning forest of the cinema graph, weighted by shared movie count."""
    return forest.backbone(cinema_graph(spark, data_dir)[1], "shared_movies")


def user_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that predicts ten links per cinema subscriber by neighborhood similarity."""
    return graph_jobs.link_suggestions(
        spark, *_job_paths(spark, data_dir, "cinema_ratings")
    ).rows


def edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the edge betweenness job, which splits credit equally among BFS parents."""
    return graph_jobs.edge_betweenness(spark, *_job_paths(spark, data_dir)).rows


def shortest_path_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard edge betweenness, which splits credit by shortest-path count."""
    return betweenness.edge_betweenness(club_graph(spark, data_dir), credit="paths")


def approx_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate standard edge betweenness by sampling BFS roots in large components."""
    return betweenness.sampled_edge_betweenness(club_graph(spark, data_dir))


def cinema_edge_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job that estimates standard betweenness on the cinema graph's giant component."""
    paths = _job_paths(spark, data_dir, "cinema_ratings")
    return graph_jobs.estimated_betweenness(spark, *paths).rows


def edge_removal_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all edges in the order that divisive clustering removes them."""
    return divisive.removal_order(
        betweenness.edge_betweenness(club_graph(spark, data_dir))
    )


def divisive_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the divisive clustering job and return each non-isolated user's community."""
    return graph_jobs.divisive_communities(spark, *_job_paths(spark, data_dir)).rows


def cinema_divisive_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the divisive clustering job on the cinema graph using estimated standard betweenness."""
    paths = _job_paths(spark, data_dir, "cinema_ratings")
    return graph_jobs.divisive_communities(
        spark, *paths, roots=graph_jobs.SAMPLED_ROOTS
    ).rows


def divisive_modularity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modularity score of each graph partition produced by divisive clustering."""
    return divisive.Division.of(club_graph(spark, data_dir)).curve()


def girvan_newman_bisection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisect each component, recomputing betweenness after every edge removal."""
    return _rename_id_to_user_id(
        bisection.bisect_components(club_graph(spark, data_dir))
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected, high-modularity communities without computing betweenness."""
    return _rename_id_to_user_id(
        agglomerative.modularity_communities(club_edges(spark, data_dir))
    )


def edge_structural_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighborhood similarity of each edge's endpoints."""
    return structural.edge_similarity(club_edges(spark, data_dir))


def structural_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the structural clustering job and return each user's community."""
    return graph_jobs.structural_communities(spark, *_job_paths(spark, data_dir)).rows


def structural_modularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the structural communities at four similarity thresholds."""
    users = club_users(spark, data_dir)
    edges = club_edges(spark, data_dir)
    return structural.epsilon_sweep(users, edges, SWEEP_PERCENTS)


def structural_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each user as a structural community member, a hub or an outlier."""
    edges, labels = _structural_edges_and_labels(spark, data_dir)
    return structural.classify_roles(edges, labels).toDF(
        "user_id", "user_role", "adjacent_communities"
    )


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structural community's members in ascending order, in pages of 1000."""
    _, labels = _structural_edges_and_labels(spark, data_dir)
    return profiles.community_members(labels)


def community_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the structural communities as text and return one report line per community."""
    _, labels = _structural_edges_and_labels(spark, data_dir)
    lines = materialize(layouts.community_lines(labels))
    writers.write_lines(lines, scratch_path(spark, "community-report"))
    return layouts.whole_lines(lines).toDF("community", "member_count", "report_line")


def community_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each structural community's top five movies by distinct rater count."""
    _, labels = _structural_edges_and_labels(spark, data_dir)
    return profiles.top_movies(labels, read_table(spark, data_dir, "club_ratings"))


def community_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare modularity and community sizes across methods, excluding isolated users."""
    edges = club_edges(spark, data_dir)
    graph = components.ComponentGraph.of(edges)
    labels_by_method = {
        "components": graph.labels.toDF("id", "community"),
        "divisive": divisive.Division.of(graph).best_communities(),
        "structural": structural.structural_communities(
            graph.labels.select("id"), edges
        ),
        "modularity": agglomerative.modularity_communities(edges),
    }
    return modularity.compare_partitions(edges, labels_by_method)


def _job_paths(
    spark: SparkSession, data_dir: str, table: str = "club_ratings"
) -> tuple[str, str]:
    return table_path(data_dir, table), scratch_path(spark, "graph-report")


def _structural_edges_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    edges = club_edges(spark, data_dir)
    return edges, structural.structural_communities(club_users(spark, data_dir), edges)


def _rename_id_to_user_id(vertices: DataFrame) -> DataFrame:
    return vertices.withColumnRenamed("id", "user_id")
