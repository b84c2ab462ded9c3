SELECT level, count(*) AS row_count, min(date) AS min_date, max(date) AS max_date, min(cost) AS min_cost,
       max(cost) AS max_cost, min(roas) AS min_roas, max(roas) AS max_roas, min(cpc) AS min_cpc, max(cpc) AS max_cpc
FROM ads_all GROUP BY 1
