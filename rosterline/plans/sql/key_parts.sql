-- What stands for null in hashed text.
SELECT '_dbt_utils_surrogate_key_null_' AS null_part
