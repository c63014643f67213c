WITH {{stored_posts}}
SELECT analysis_id, post_id,
       regexp_replace(text, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{2300}-\x{23FF}\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}]', '', 'g') AS text
FROM stored_posts
