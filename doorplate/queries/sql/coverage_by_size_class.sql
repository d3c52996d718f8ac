SELECT release_id, (10 ** (length(t.num_civici::VARCHAR) - 1))::BIGINT AS size_from,
       count(*) AS municipalities, count(*) FILTER (t.located > 0) AS with_any,
       sum(t.num_civici)::BIGINT AS num_civici, sum(t.located)::BIGINT AS located,
       median(100 * t.located / t.num_civici) AS median_coverage_pct
FROM address_tally t
GROUP BY ALL
