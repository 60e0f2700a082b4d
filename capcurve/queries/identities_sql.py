"""DuckDB SQL equivalents of the ``identities`` crosswalk queries.

Record linkage is omitted because DuckDB does not support NFKD normalization.
"""

FLATTEN_ID_BINDINGS = """
    SELECT response_id, binding_no::int AS binding_no,
        split(binding ->> '$.item.value', '/')[-1] AS entity_id,
        binding ->> '$.itemLabel.value' AS name,
        binding ->> '$.basketballRefID.value' AS bref_id,
        binding ->> '$.NBAID.value' AS nba_id_text
    FROM (
        SELECT response_id, unnest(bindings) AS binding, generate_subscripts(bindings, 1) AS binding_no
        FROM (
            SELECT response_id, json_extract(json_text, '$.results.bindings[*]') AS bindings
            FROM id_responses WHERE json_valid(json_text)))"""

CLEAN_CROSSWALK = rf"""
    SELECT *, count(*) OVER (PARTITION BY nba_id) AS bref_ids_of_player,
        count(*) OVER (PARTITION BY bref_id) AS players_of_bref_id
    FROM (
        SELECT regexp_extract(nba_id_text, '\d+')::bigint AS nba_id, bref_id, response_id, binding_no
        FROM ({FLATTEN_ID_BINDINGS})
        WHERE bref_id IS NOT NULL AND regexp_full_match(nba_id_text, ' *\d{{1,18}}(\.\d*)? *')
        QUALIFY row_number() OVER (PARTITION BY nba_id, bref_id ORDER BY response_id, binding_no) = 1)"""

LOAD_CROSSWALK = f"""
    SELECT nba_id, bref_id, false AS is_new FROM player_ids
    UNION ALL
    SELECT nba_id, bref_id, true
    FROM (
        FROM ({CLEAN_CROSSWALK}) ANTI JOIN player_ids USING (nba_id)
        QUALIFY row_number() OVER (PARTITION BY nba_id ORDER BY response_id, binding_no) = 1)
    ANTI JOIN player_ids USING (bref_id)
    QUALIFY row_number() OVER (PARTITION BY bref_id ORDER BY response_id, binding_no) = 1"""

CROSSWALK_CONFLICT_GROUPS = f"""
    WITH RECURSIVE pairs AS MATERIALIZED (
        FROM (SELECT nba_id, bref_id FROM player_ids UNION SELECT nba_id, bref_id FROM ({CLEAN_CROSSWALK}))),
    reached(nba_id, origin) AS (
        SELECT nba_id, nba_id FROM pairs
        UNION
        SELECT far.nba_id, origin
        FROM reached JOIN pairs near USING (nba_id) JOIN pairs far ON far.bref_id = near.bref_id)
    SELECT nba_id, bref_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_pairs,
        EXISTS (FROM player_ids s WHERE s.nba_id = pairs.nba_id AND s.bref_id = pairs.bref_id) AS is_stored
    FROM pairs JOIN (SELECT nba_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (nba_id)
    QUALIFY group_pairs > 1"""
