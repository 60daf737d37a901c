WITH reviews_f AS (
    SELECT review_id, order_id, review_score,
           coalesce(review_comment_title, 'No Title') AS review_comment_title,
           coalesce(review_comment_message, 'No Comment') AS review_comment_message,
           review_creation_date, review_answer_timestamp
    FROM order_reviews
)
SELECT * FROM reviews_f
