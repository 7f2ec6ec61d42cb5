-- uses: facts
WITH findings (table_name, row_id, found) AS (
    SELECT 'dim_driver', driver_id, [
        if(length(driver_ref) > 50, 'driver_ref too_long', NULL),
        if(length(code) > 3, 'code too_long', NULL),
        if(length(full_name) > 100, 'full_name too_long', NULL),
        if(length(nationality) > 50, 'nationality too_long', NULL)
    ] FROM dim_driver
    UNION ALL SELECT 'dim_team', team_id, [
        if(length(team_ref) > 50, 'team_ref too_long', NULL),
        if(name IS NULL, 'name not_null', NULL),
        if(length(name) > 100, 'name too_long', NULL),
        if(length(nationality) > 50, 'nationality too_long', NULL)
    ] FROM dim_team
    UNION ALL SELECT 'dim_circuit', circuit_id, [
        if(length(circuit_ref) > 50, 'circuit_ref too_long', NULL),
        if(name IS NULL, 'name not_null', NULL),
        if(length(name) > 100, 'name too_long', NULL),
        if(length(locality) > 100, 'locality too_long', NULL),
        if(length(country) > 50, 'country too_long', NULL)
    ] FROM dim_circuit
    UNION ALL SELECT 'dim_race', race_id, [
        if(race_date IS NULL, 'race_date not_null', NULL),
        if(year IS NULL, 'year not_null', NULL),
        if(season IS NULL, 'season not_null', NULL),
        if(length(race_name) > 100, 'race_name too_long', NULL),
        if(year NOT BETWEEN -32768 AND 32767, 'year out_of_range', NULL),
        if(season NOT BETWEEN -32768 AND 32767, 'season out_of_range', NULL),
        if(round NOT BETWEEN -32768 AND 32767, 'round out_of_range', NULL)
    ] FROM dim_race
    UNION ALL SELECT 'dim_status', status_id, [
        if(description IS NULL, 'description not_null', NULL),
        if(length(description) > 100, 'description too_long', NULL)
    ] FROM dim_status
    UNION ALL SELECT 'fact_result', result_id, [
        if(grid NOT BETWEEN -32768 AND 32767, 'grid out_of_range', NULL),
        if(finish NOT BETWEEN -32768 AND 32767, 'finish out_of_range', NULL),
        if(laps NOT BETWEEN -32768 AND 32767, 'laps out_of_range', NULL),
        if(pit_stops NOT BETWEEN -32768 AND 32767, 'pit_stops out_of_range', NULL),
        if(places_gained NOT BETWEEN -32768 AND 32767, 'places_gained out_of_range', NULL)
    ] FROM facts
)
SELECT table_name, row_id, split_part(finding, ' ', 1) AS column_name,
       split_part(finding, ' ', 2) AS rule
FROM (SELECT table_name, row_id, unnest(found) AS finding FROM findings)
WHERE finding IS NOT NULL
