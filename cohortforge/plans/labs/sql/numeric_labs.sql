-- The landed lab rows with their value as a number, where it is one.
SELECT *,
       if(regexp_full_match(test_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(test_value AS double)), try_cast(test_value AS double), NULL) AS value
FROM raw_lab_results
