SELECT * FROM rollup_v
