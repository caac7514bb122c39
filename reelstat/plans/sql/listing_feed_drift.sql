WITH latest AS ({latest_listings}),
feed AS (SELECT * FROM ({standard_feed}))
SELECT l.movie_id, l.rating AS listing_rating, f.rating AS feed_rating, l.rating - f.rating AS rating_diff,
       l.votes AS listing_votes, f.votes AS feed_votes, l.votes - f.votes AS votes_diff, l.crawled_at
FROM latest l JOIN feed f ON l.movie_id = f.movie_id
