SELECT * FROM explorer_t
