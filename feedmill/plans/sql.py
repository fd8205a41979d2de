"""DuckDB SQL for run outcomes and run summaries."""

from feedmill.creatures.sql import UNLOADED_RESPONSES
from feedmill.functions.sql import responses
from feedmill.games.sql import NEW_LOG_ROWS, PROBE_RESULTS
from feedmill.sources.sql import REJECTED_RUNS
from feedmill.weather.sql import FORECAST_VERDICTS

_FATAL_RESPONSES = f"""
SELECT response_id, verdict AS reason FROM ({FORECAST_VERDICTS}) WHERE verdict NOT IN ('ok', 'empty')
UNION ALL
SELECT response_id, 'listing_failed' FROM {responses("creature_listing")} WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
UNION ALL
SELECT response_id, 'bad_document' FROM ({UNLOADED_RESPONSES}) WHERE rejects_run
"""

RUN_OUTCOMES = f"""
WITH faults AS (
    SELECT run_id, arg_min(reason, response_id) FILTER (source = 'forecast') AS of_forecast,
        max(reason) FILTER (source <> 'forecast') AS of_creatures
    FROM ({_FATAL_RESPONSES}) JOIN api_responses USING (response_id) GROUP BY run_id),
reasons AS (
    SELECT run_id, domain, CASE domain WHEN 'weather' THEN of_forecast WHEN 'creatures' THEN of_creatures
        ELSE if(run_id IN ({REJECTED_RUNS}), 'bad_targets', NULL) END AS reason
    FROM ingest_runs LEFT JOIN faults USING (run_id) WHERE domain IN ('weather', 'games', 'creatures'))
SELECT run_id, domain, reason IS NOT NULL AS failed, reason FROM reasons
"""

RUN_SUMMARY = f"""
WITH fatal AS (SELECT response_id FROM ({_FATAL_RESPONSES})),
useless AS (
    SELECT response_id FROM ({UNLOADED_RESPONSES}) UNION SELECT response_id FROM ({NEW_LOG_ROWS}) WHERE NOT ok
    UNION SELECT response_id FROM ({PROBE_RESULTS}) WHERE NOT ok),
asked AS (
    SELECT run_id, count(DISTINCT response_id) AS tries, max(fetched_at) AS last_try,
        bool_or(response_id IN (FROM fatal)) OR bool_and(response_id IN (FROM useless)) AS failed
    FROM api_responses GROUP BY run_id, source, endpoint)
SELECT run_id, domain, started_at, count(tries) AS requests, count(*) FILTER (failed) AS failed_requests,
    ifnull(sum(tries), 0)::BIGINT AS attempts, max(last_try) AS finished_at,
    CASE WHEN attempts = 0 THEN 'silent' WHEN failed_requests = requests THEN 'failed'
        WHEN failed_requests > 0 THEN 'partial' ELSE 'complete' END AS outcome
FROM ingest_runs LEFT JOIN asked USING (run_id) GROUP BY run_id, domain, started_at
"""
