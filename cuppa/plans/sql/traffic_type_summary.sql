SELECT traffic_type, CAST(sum(sessions) AS BIGINT) AS sessions, avg(score) AS mean_score, count(*) AS sources,
       CAST(NULL AS DOUBLE) AS mean_duration, CAST(NULL AS DOUBLE) AS mean_bounce
FROM (SELECT *, CASE WHEN source = 'direct' THEN 'direct' WHEN contains(lower(source), 'google') THEN 'search'
                     WHEN contains(lower(source), 'instagram') OR contains(lower(source), 'facebook')
                          OR contains(lower(source), 'twitter') THEN 'social' ELSE 'other' END AS traffic_type
      FROM engagement_v)
GROUP BY 1
UNION ALL
SELECT NULL, CAST(sum(sessions) AS BIGINT), avg(score), count(*), avg(mean_duration), avg(mean_bounce) FROM engagement_v
