-- Master rows of the week before 2025-03-03.
SELECT * FROM posts WHERE tweet_date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02'
