-- The performance ratings with their scores, from the best to the worst.
SELECT performance_rating, score::SMALLINT AS rating_score
FROM (VALUES ('Excellent', 4), ('Good', 3), ('Satisfactory', 2), ('Needs Improvement', 1))
    AS t(performance_rating, score)
