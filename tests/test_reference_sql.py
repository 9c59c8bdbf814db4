"""Each job against its DuckDB reference SQL on the smallest scale and the odd tables."""

from __future__ import annotations

import os

import pytest

from compare import diff, duck
from graphweave.jobs import analytics as aj
from graphweave.jobs import catalog as cj
from graphweave.jobs import matches as mj
from graphweave.jobs import paths as pj
from graphweave.jobs import quality as qj
from graphweave.jobs import storage as sj
from graphweave.jobs import tracks as tj
from graphweave.operators import annotations as ann
from graphweave.operators import edges as edg
from graphweave.operators import links as lnk
from graphweave.operators import nodes as nod
from graphweave.operators import quality as qop
from graphweave.operators import tags as tg
from graphweave.operators import tracks as trk

CASES = [
    (cj.member_links, lnk.MEMBER_LINKS_SQL),
    (cj.popular_tags, tg.POPULAR_TAGS_SQL),
    (cj.max_tag_votes, tg.MAX_TAG_VOTES_SQL),
    (cj.max_tag_popularity, tg.MAX_TAG_POPULARITY_SQL),
    (cj.top_tag, tg.TOP_TAG_SQL),
    (cj.top_tag_compat, tg.TOP_TAG_COMPAT_SQL),
    (cj.tied_top_tags, tg.TIED_TOP_TAGS_SQL),
    (cj.concat_annotations, ann.CONCAT_ANNOTATIONS_SQL),
    (cj.artist_nodes, nod.ARTIST_NODES_SQL),
    (cj.artist_nodes_compat, nod.ARTIST_NODES_COMPAT_SQL),
    (cj.band_nodes, nod.BAND_NODES_SQL),
    (cj.band_nodes_compat, nod.BAND_NODES_COMPAT_SQL),
    (cj.release_nodes, nod.RELEASE_NODES_SQL),
    (cj.release_nodes_compat, nod.RELEASE_NODES_COMPAT_SQL),
    (cj.membership_edges, edg.MEMBERSHIP_EDGES_SQL),
    (cj.artist_collaboration_edges, edg.ARTIST_COLLABORATION_EDGES_SQL),
    (cj.band_collaboration_edges, edg.BAND_COLLABORATION_EDGES_SQL),
    (cj.graph_vertices, edg.GRAPH_VERTICES_SQL),
    (cj.graph_edges, edg.GRAPH_EDGES_SQL),
    (cj.unresolved_edges, edg.UNRESOLVED_EDGES_SQL),
    (cj.load_report, sj.LOAD_REPORT_SQL),
    (mj.scan_artists, mj.SCAN_ARTISTS_SQL),
    (mj.find_nodes_by_name, mj.FIND_NODES_BY_NAME_SQL),
    (mj.search_band_style, mj.SEARCH_BAND_STYLE_SQL),
    (mj.search_artist_name, mj.SEARCH_ARTIST_NAME_SQL),
    (mj.artists_in_eighties, mj.ARTISTS_IN_EIGHTIES_SQL),
    (mj.eighties_artists_to_bands, mj.EIGHTIES_ARTISTS_TO_BANDS_SQL),
    (mj.band_members, mj.BAND_MEMBERS_SQL),
    (mj.band_members_all, mj.BAND_MEMBERS_ALL_SQL),
    (mj.metal_band_members, mj.METAL_BAND_MEMBERS_SQL),
    (mj.electro_artists_in_metal_bands, mj.ELECTRO_ARTISTS_IN_METAL_BANDS_SQL),
    (mj.old_metal_band_neighbors, mj.OLD_METAL_BAND_NEIGHBORS_SQL),
    (mj.artist_name_neighbors, mj.ARTIST_NAME_NEIGHBORS_SQL),
    (mj.node_neighborhood, mj.NODE_NEIGHBORHOOD_SQL),
    (aj.node_degrees, aj.NODE_DEGREES_SQL),
    (aj.isolated_nodes, aj.ISOLATED_NODES_SQL),
    (aj.top_hub_nodes, aj.TOP_HUB_NODES_SQL),
    (aj.parallel_edge_pairs, aj.PARALLEL_EDGE_PAIRS_SQL),
    (aj.shared_member_bands, aj.SHARED_MEMBER_BANDS_SQL),
    (aj.co_credited_artist_pairs, aj.CO_CREDITED_ARTIST_PAIRS_SQL),
    (aj.artist_release_counts, aj.ARTIST_RELEASE_COUNTS_SQL),
    (aj.band_member_counts, aj.BAND_MEMBER_COUNTS_SQL),
    (aj.style_node_counts, aj.STYLE_NODE_COUNTS_SQL),
    (aj.band_style_links, aj.BAND_STYLE_LINKS_SQL),
    (aj.style_affinity, aj.STYLE_AFFINITY_SQL),
    (aj.artist_type_summary, aj.ARTIST_TYPE_SUMMARY_SQL),
    (aj.release_collaborators, aj.RELEASE_COLLABORATORS_SQL),
    (aj.artist_band_counts, aj.ARTIST_BAND_COUNTS_SQL),
    (aj.release_status_language_counts, aj.RELEASE_STATUS_LANGUAGE_COUNTS_SQL),
    (tj.count_track_rows, trk.COUNT_TRACK_ROWS_SQL),
    (tj.count_distinct_tracks, trk.COUNT_DISTINCT_TRACKS_SQL),
    (tj.top_track_artists, trk.TOP_TRACK_ARTISTS_SQL),
    (tj.track_co_performers, trk.TRACK_CO_PERFORMERS_SQL),
    (tj.track_credit_coverage, tj.TRACK_CREDIT_COVERAGE_SQL),
    (tj.import_track_credits, tj.IMPORT_TRACK_CREDITS_SQL),
    (tj.merge_track_credits, tj.MERGE_TRACK_CREDITS_SQL),
    (qj.validate_catalogue, qj.VALIDATE_CATALOGUE_SQL),
    (qj.quarantine_bad_links, lnk.QUARANTINE_BAD_LINKS_SQL),
    (qj.release_drop_report, qop.RELEASE_DROP_REPORT_SQL),
    (qj.credit_count_mismatch, qop.CREDIT_COUNT_MISMATCH_SQL),
    (qj.duplicate_link_report, lnk.DUPLICATE_LINK_REPORT_SQL),
    (pj.hop_distances_from_node, pj.HOP_DISTANCES_FROM_NODE_SQL),
    (pj.artist_ego_network, pj.ARTIST_EGO_NETWORK_SQL),
    (sj.build_music_graph, sj.LOAD_REPORT_SQL),
    (sj.build_band_graph, sj.BUILD_BAND_GRAPH_SQL),
    (sj.build_graph_from_spec, sj.LOAD_REPORT_SQL),
    (sj.import_from_database, sj.IMPORT_FROM_DATABASE_SQL),
    (sj.add_tracks_to_graph, sj.ADD_TRACKS_TO_GRAPH_SQL),
    (sj.index_graph_keys, sj.INDEX_GRAPH_KEYS_SQL),
    (sj.export_graph_batches, sj.EXPORT_GRAPH_BATCHES_SQL),
    (sj.detach_delete, sj.DETACH_DELETE_SQL),
    (sj.wipe_graph, sj.WIPE_GRAPH_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, con, job, sql):
    assert diff(job(spark, folder), con, sql) is None
