SELECT
    title,
    name AS book,
    count(*) AS reviews,
    avg(rate) FILTER (rate BETWEEN 1 AND 5) AS mean_rate
FROM review_pairs AS pairs
JOIN movies ON pairs.movie = upper(title)
JOIN books ON pairs.book = upper(name)
GROUP BY title, name
