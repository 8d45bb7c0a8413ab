-- uses: bronze_normalize
SELECT word, CAST(value AS VARCHAR) AS unsigned_value,
    CAST(CASE WHEN value + value >= modulus THEN value - modulus ELSE value END AS VARCHAR) AS signed_value,
    '0x' || nullif(right(word, 40), '') AS address_value
FROM (
    SELECT word,
        list_reduce(
            [CAST(digit AS BIGNUM) FOR digit IN string_split(CAST(CAST(unhex('00' || word) AS BIT) AS VARCHAR), '')],
            lambda total, digit: total + total + digit) AS value,
        CAST('115792089237316195423570985008687907853269984665640564039457584007913129639936' AS BIGNUM) AS modulus
    FROM (
        SELECT unnest(regexp_extract_all(substr(text, 3), '(?s).{1,64}')) AS word
        FROM (SELECT unnest([topic1, topic2, topic3, data]) AS text FROM bronze_normalize)
        UNION SELECT '')
    WHERE regexp_full_match(word, '[0-9a-fA-F]*'))
