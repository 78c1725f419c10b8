WITH posts AS (
    SELECT tags['model_version'] AS model_version, ${joined_outputs} AS post,
           regexp_extract_all(post, '[^${white_space}]+') AS words,
           len(words) BETWEEN 150 AND 250 AS sized,
           len(list_filter(words, lambda word: regexp_matches(word, '^#[\p{L}\p{N}]'))) BETWEEN 2 AND 3 AS tagged,
           regexp_matches(post, '[0-9]{4}\.[0-9]+v[0-9]') AS cites
    FROM traces WHERE post IS NOT NULL
)
SELECT model_version, count(*) AS posts, count(*) FILTER (sized) AS right_length, count(*) FILTER (tagged) AS right_hashtags,
       count(*) FILTER (cites) AS with_citation, count(*) FILTER (sized AND tagged AND cites) AS compliant
FROM posts GROUP BY 1
