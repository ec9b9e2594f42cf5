SELECT college_id, college_name, city, state, country, ownership, tier, category, established_date,
       status, load_ts, batch_id
FROM clean_colleges_t
