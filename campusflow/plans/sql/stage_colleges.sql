SELECT * FROM stg_colleges
