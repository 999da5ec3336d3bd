"""Reference SQL for the profile jobs."""

FRIENDS_BY_AGE_SQL = """WITH people AS (SELECT DISTINCT * FROM profiles)
SELECT age, CAST(sum(num_friends) AS BIGINT) AS total_friends, count(num_friends) AS people,
       CAST(sum(num_friends) AS DOUBLE) / nullif(count(num_friends), 0) AS mean_friends
FROM people WHERE age IS NOT NULL GROUP BY age"""
