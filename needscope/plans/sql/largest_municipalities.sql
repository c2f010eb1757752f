SELECT municipality_sk, municipality, department, count(*) AS people,
       row_number() OVER (ORDER BY people DESC, municipality_sk)::INT AS row_rank
FROM survey_facts JOIN dim_municipality USING (municipality_sk)
GROUP BY municipality_sk, municipality, department
QUALIFY row_rank <= 10
