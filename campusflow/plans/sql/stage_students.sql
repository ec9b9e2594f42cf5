SELECT * FROM stg_students
