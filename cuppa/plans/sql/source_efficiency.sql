SELECT source, sessions, revenue, rps, tier,
       CASE tier WHEN 'high' THEN 'raise_budget' WHEN 'low' THEN 'fix_landing_page' END AS action
FROM (SELECT *, CASE WHEN rps > 1000 THEN 'high' WHEN sessions >= 2 AND rps < 500 THEN 'low' ELSE 'normal' END AS tier
      FROM source_revenue_v)
