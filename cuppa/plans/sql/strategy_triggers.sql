SELECT rule, matched_sessions,
       n > 0 AND CASE rule WHEN 'expand_search_ads' THEN matched_sessions IS NULL OR matched_sessions < 20
                           WHEN 'retention' THEN coalesce(matched_sessions > 10, false)
                           WHEN 'social' THEN matched_sessions IS NULL OR matched_sessions < 5
                           WHEN 'seo' THEN matched_sessions IS NULL OR matched_sessions < 15
                           ELSE true END AS fired
FROM (
  SELECT count(*) AS n,
         CAST(sum(sessions) FILTER (WHERE contains(lower(source), 'google')) AS BIGINT) AS expand_search_ads,
         CAST(sum(sessions) FILTER (WHERE contains(lower(source), 'direct')) AS BIGINT) AS retention,
         CAST(sum(sessions) FILTER (WHERE contains(lower(source), 'instagram')) AS BIGINT) AS social,
         CAST(sum(sessions) FILTER (WHERE contains(lower(source), 'google') OR contains(lower(source), 'yahoo')
                                       OR contains(lower(source), 'bing')) AS BIGINT) AS seo,
         CAST(NULL AS BIGINT) AS email
  FROM source_revenue_v)
UNPIVOT INCLUDE NULLS (matched_sessions FOR rule IN (expand_search_ads, retention, social, seo, email))
