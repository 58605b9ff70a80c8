"""DuckDB reference queries that the tests compare with the output of the recommender jobs.

These queries favour clarity over scalability: they evaluate each tree separately for every
request and post.
"""

# Feed events

PROFILED_COLUMNS = {
    "property_sales": "unique_id parcel_id property_address sale_date sale_price legal_reference "
    "sold_as_vacant owner_address",
    "case_reports": "location date continent population total_cases new_cases total_deaths "
    "new_deaths",
    "vaccination_reports": "location date new_vaccinations",
    "user_profiles": "user_id gender age country city exp_group os source",
    "posts": "post_id text topic",
    "feed_events": "ts user_id post_id action target",
}

MISSING_VALUE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count("{column}") AS null_count,
           count(*) FILTER (trim("{column}"::VARCHAR, ' ') = '') AS blank_count,
           count(DISTINCT "{column}") AS distinct_count
    FROM {table}
    """ for table, columns in PROFILED_COLUMNS.items() for column in columns.split())

FEED_PROFILE = """
SELECT action, target, coalesce(action = 'view', false) AS is_view, count(*) AS event_count,
       count(DISTINCT user_id) AS user_count, count(DISTINCT post_id) AS post_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM feed_events
GROUP BY ALL
"""

LIKED_PAIRS = "SELECT DISTINCT user_id, post_id FROM feed_events WHERE action = 'like'"

EVENT_STATUSES = """
SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY ts, user_id, post_id, action, target) > 1
                THEN 'repeat'
            WHEN coalesce(action, '') NOT IN ('view', 'like') THEN 'bad_action'
            WHEN coalesce(target, -1) NOT IN (0, 1) THEN 'bad_target'
            WHEN user_id NOT IN (SELECT user_id FROM user_profiles) THEN 'unknown_user'
            WHEN post_id NOT IN (SELECT post_id FROM posts) THEN 'unknown_post'
            ELSE 'ok' END AS status
FROM feed_events
"""

DAILY_EVENT_STATUSES = f"""
SELECT ts::DATE AS day, status, count(*) AS event_count FROM ({EVENT_STATUSES}) GROUP BY ALL
"""

LIKES_WITH_PRECEDING_VIEW = """
WITH likes AS (
    SELECT DISTINCT user_id, post_id, ts AS like_ts FROM feed_events WHERE action = 'like'
),
views AS (
    SELECT user_id, post_id, ts AS view_ts, max(target) AS view_target
    FROM feed_events
    WHERE action = 'view'
    GROUP BY ALL
)
SELECT likes.*, view_ts, view_target,
       (epoch_us(like_ts) - epoch_us(view_ts)) // 1000000 AS delay_seconds
FROM likes
ASOF LEFT JOIN views
    ON likes.user_id = views.user_id AND likes.post_id = views.post_id AND like_ts >= view_ts
"""

USER_INTERACTION_FEATURES = """
WITH favourites AS (
    SELECT user_id, topic AS favourite_topic
    FROM feed_events JOIN posts USING (post_id)
    WHERE action = 'like' AND topic IS NOT NULL
    GROUP BY user_id, topic
    QUALIFY rank() OVER (PARTITION BY user_id ORDER BY count(DISTINCT post_id) DESC, topic) = 1
)
SELECT user_id,
       count(*) FILTER (action = 'view') AS view_count,
       count(*) FILTER (action = 'like') AS like_count,
       count(DISTINCT post_id) FILTER (action = 'view') AS viewed_posts,
       count(DISTINCT ts::DATE) AS active_days,
       like_count / nullif(view_count, 0) AS like_rate,
       max(ts) AS last_ts,
       favourite_topic
FROM user_profiles
LEFT JOIN (SELECT * FROM feed_events WHERE action IN ('view', 'like')) USING (user_id)
LEFT JOIN favourites USING (user_id)
GROUP BY user_id, favourite_topic
"""

# Text features

LEMMA_TEXTS = r"""
WITH split AS (
    SELECT post_id,
           string_split(
               replace(replace(
                   regexp_replace(lower(text), '[!-/:-@\[\]-`{-~]', ' ', 'g'),
               chr(10) || chr(10), ' '), chr(10), ' '),
               ' '
           ) AS pieces
    FROM posts
),
words AS (
    SELECT post_id, unnest(pieces) AS form, generate_subscripts(pieces, 1) AS place FROM split
)
SELECT post_id, string_agg(coalesce(lemma, form), ' ' ORDER BY place) AS lemma_text
FROM posts LEFT JOIN words USING (post_id) LEFT JOIN word_lemmas USING (form)
GROUP BY post_id
"""

EXTENDED_LEXICON = r"""
WITH words AS (
    SELECT form, count(*) AS word_count
    FROM (
        SELECT unnest(string_split_regex(lower(text), '[ \n!-/:-@\[\]-`{-~]')) AS form FROM posts
    )
    WHERE regexp_full_match(form, '\pL+')
    GROUP BY form
),
rules AS (
    SELECT form[shared + 1:] AS ending, lemma[shared + 1:] AS replacement
    FROM (
        SELECT *,
               len([n FOR n IN range(1, len(form) + 1) IF starts_with(lemma, form[:n])]) AS shared
        FROM word_lemmas
    )
    WHERE ending != ''
    GROUP BY ALL
    HAVING count(*) >= 10
),
derived AS (
    SELECT form, form[:len(form) - len(ending)] || replacement AS lemma
    FROM words JOIN rules ON ends_with(form, ending) AND form != ending
    WHERE form NOT IN (SELECT unnest([form, lemma]) FROM word_lemmas)
      AND form[:len(form) - len(ending)] || replacement
          IN (SELECT lemma FROM word_lemmas UNION SELECT form FROM words)
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY len(lemma), lemma) = 1
)
SELECT form, lemma, origin, coalesce(word_count, 0) AS word_count
FROM (SELECT *, 'listed' AS origin FROM word_lemmas UNION ALL SELECT *, 'rule' FROM derived)
LEFT JOIN words USING (form)
"""

TERM_COUNTS = rf"""
SELECT post_id, term, count(*) AS term_count
FROM (
    SELECT post_id, unnest(regexp_extract_all(lemma_text, '[\pL\pN_]{{2,}}')) AS term
    FROM ({LEMMA_TEXTS})
)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
"""

VOCABULARY = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index,
       sum(term_count)::BIGINT AS term_count, count(*) AS document_count,
       ln((1 + (SELECT count(*) FROM posts)) / (1 + count(*))) + 1 AS idf
FROM ({TERM_COUNTS})
GROUP BY term
"""

TFIDF_WEIGHTS = f"""
SELECT post_id, term, term_count, raw / sqrt(sum(raw * raw) OVER (PARTITION BY post_id)) AS weight
FROM (
    SELECT *,
           term_count * (
               ln((1 + (SELECT count(*) FROM posts)) / (1 + count(*) OVER (PARTITION BY term))) + 1
           ) AS raw
    FROM ({TERM_COUNTS})
)
"""

TFIDF_SUMMARY = f"""
WITH weights AS ({TFIDF_WEIGHTS})
SELECT post_id, coalesce(sum(weight), 0) AS total_tfidf, coalesce(max(weight), 0) AS max_tfidf,
       coalesce(sum(weight) / (SELECT count(DISTINCT term) FROM weights), 0) AS mean_tfidf
FROM posts LEFT JOIN weights USING (post_id)
GROUP BY post_id
"""

TFIDF_SUMMARY_WITH_FROZEN_VOCABULARY = f"""
WITH flagged AS (
    SELECT post_id,
           post_id NOT IN (SELECT post_id FROM feed_events WHERE ts < '2021-12-15') AS is_new
    FROM posts
),
counts AS ({TERM_COUNTS}),
frozen AS (
    SELECT term,
           ln((1 + (SELECT count(*) FROM flagged WHERE NOT is_new)) / (1 + count(*))) + 1 AS idf
    FROM counts JOIN flagged USING (post_id)
    WHERE NOT is_new
    GROUP BY term
)
SELECT post_id, is_new,
       coalesce(sum(term_count) FILTER (idf IS NULL), 0)::BIGINT AS unknown_terms,
       coalesce(sum(term_count * idf) / sqrt(sum((term_count * idf) ** 2)), 0) AS total_tfidf,
       coalesce(max(term_count * idf) / sqrt(sum((term_count * idf) ** 2)), 0) AS max_tfidf,
       total_tfidf / greatest(any_value(size), 1) AS mean_tfidf
FROM flagged LEFT JOIN counts USING (post_id) LEFT JOIN frozen USING (term),
     (SELECT count(*) AS size FROM frozen)
GROUP BY post_id, is_new
"""

POST_TOKENS = r"""
WITH sequences AS (
    SELECT post_id,
           ['[CLS]'] || regexp_extract_all(coalesce(text, ''), '[\pL\pN]+|[[:punct:]]')[:510]
               || ['[SEP]'] AS tokens
    FROM posts
),
places AS (
    SELECT post_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM sequences
),
known AS (
    SELECT post_id, place, coalesce(token, '[UNK]') AS token
    FROM places LEFT JOIN encoder_vocab ON word = token
)
SELECT post_id, place, token_id, vector::DOUBLE[] AS vector
FROM known JOIN encoder_vocab USING (token)
"""

PADDED_SEQUENCES = f"""
WITH unpadded AS (
    SELECT post_id, count(*)::INT AS sequence_length, list(token_id ORDER BY place) AS ids,
           max(count(*)) OVER () AS longest
    FROM ({POST_TOKENS})
    GROUP BY post_id
)
SELECT post_id, sequence_length, list_resize(ids, longest, pad.token_id) AS input_ids,
       [(place < sequence_length)::INT FOR place IN range(longest)] AS attention_mask
FROM unpadded, (SELECT token_id FROM encoder_vocab WHERE token = '[PAD]') pad
"""

POST_EMBEDDINGS = f"""
SELECT post_id,
       [{", ".join(f"sum(weight * vector[{i + 1}]) / sum(weight)" for i in range(64))}] AS embedding
FROM (
    SELECT post_id, vector, exp(list_dot_product(vector, first_vector) / 8) AS weight
    FROM ({POST_TOKENS}),
         (SELECT vector::DOUBLE[] AS first_vector FROM encoder_vocab WHERE token = '[CLS]')
)
GROUP BY post_id
"""

# Vectors

MEAN_EMBEDDING = "[" + ", ".join(f"avg(embedding[{i + 1}])" for i in range(64)) + "]"

USER_EMBEDDINGS = f"""
SELECT user_id, count(*) AS liked_posts, {MEAN_EMBEDDING} AS embedding
FROM ({LIKED_PAIRS}) JOIN ({POST_EMBEDDINGS}) USING (post_id)
GROUP BY user_id
"""

USABLE_VECTORS = """
SELECT vec_id, label, embedding::DOUBLE[] AS embedding
FROM embeddings
WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
"""

CENTRED_VECTORS = f"""
WITH vectors AS ({USABLE_VECTORS})
SELECT vec_id, [embedding[i] - mean[i] FOR i IN range(1, 65)] AS by_column,
       [x - list_avg(mean) FOR x IN embedding] AS by_grand_mean
FROM vectors, (SELECT {MEAN_EMBEDDING} AS mean FROM vectors)
"""

DISTANCES_TO_CENTROIDS = f"""
WITH vectors AS ({USABLE_VECTORS}),
centres AS (
    SELECT label AS centre_label, {MEAN_EMBEDDING} AS centre
    FROM vectors
    WHERE label IS NOT NULL
    GROUP BY label
)
SELECT vec_id, centre_label, list_distance(embedding, centre) AS distance,
       row_number() OVER (PARTITION BY vec_id ORDER BY distance, centre_label) = 1 AS is_nearest
FROM vectors, centres
"""

# Training data

LABELLED_VIEWS = """
SELECT ts, user_id, post_id, target, if(ts < '2021-12-15', 'train', 'test') AS split, topic,
       gender, age, country, city, exp_group, os, source,
       hour(ts)::INT AS hour, month(ts)::INT AS month
FROM feed_events LEFT JOIN posts USING (post_id) LEFT JOIN user_profiles USING (user_id)
WHERE action = 'view' AND target IN (0, 1)
"""

VIEWS_WITH_VIEWER_FEATURES = f"SELECT * EXCLUDE (topic) FROM ({LABELLED_VIEWS})"

TRAINING_SET = f"""
SELECT ts, user_id, post_id, target, split, topic, total_tfidf, max_tfidf, mean_tfidf,
       gender, age, country, city, exp_group, os, source, hour, month
FROM ({LABELLED_VIEWS}) LEFT JOIN ({TFIDF_SUMMARY}) USING (post_id)
"""

VIEW_HISTORIES = """
WITH events AS (SELECT * FROM feed_events LEFT JOIN posts USING (post_id))
SELECT ts, user_id, post_id, target, {counts},
       (SELECT max(e.ts) FROM events e
        WHERE e.action = 'view' AND e.ts < v.ts AND e.user_id = v.user_id
              AND e.post_id = v.post_id) AS last_seen_ts
FROM events v
WHERE action = 'view' AND target IN (0, 1)
""".format(
    counts=", ".join(
        f"""(SELECT count(*) FROM events e
             WHERE e.action = '{action}' AND e.ts < v.ts AND {condition}) AS {prefix}_{action}s"""
        for prefix, condition in [
            ("user", "e.user_id = v.user_id"),
            ("post", "e.post_id = v.post_id"),
            ("topic", "e.user_id = v.user_id AND e.topic IS NOT DISTINCT FROM v.topic"),
        ]
        for action in ("view", "like")
    )
)

PROFILE_CATEGORIES = ["gender", "country", "city", "exp_group", "os", "source"]
PROFILE_AS_TEXT = ", ".join(
    f"coalesce({c}::VARCHAR, 'nan') AS {c}" for c in PROFILE_CATEGORIES
)

IMPUTED_USERS = f"""
SELECT user_id, coalesce(age, (SELECT quantile_disc(age, 0.5) FROM user_profiles)) AS age,
       {PROFILE_AS_TEXT},
       {" + ".join(f"(u.{c} IS NULL)::INT" for c in ["age", *PROFILE_CATEGORIES])} AS missing_count
FROM user_profiles u
"""

CATEGORIES = ["topic", *PROFILE_CATEGORIES, "hour", "month"]

CATEGORY_VALUES = f"""
SELECT split, target, unnest({CATEGORIES}) AS feature,
       unnest([{", ".join(f"{name}::VARCHAR" for name in CATEGORIES)}]) AS value
FROM ({LABELLED_VIEWS})
"""

LIKE_RATE_BY_FEATURE = f"""
SELECT split, feature, coalesce(value, 'nan') AS value, count(*) AS view_count,
       sum(target)::BIGINT AS positive_count, avg(target) AS like_rate
FROM ({CATEGORY_VALUES})
GROUP BY 1, 2, 3
"""

ENCODER_SELECTION = f"""
SELECT feature, count(DISTINCT value) FILTER (split = 'train') AS distinct_count,
       if(distinct_count < 5, 'one_hot', 'target') AS encoding
FROM (SELECT unnest({CATEGORIES}) AS feature) LEFT JOIN ({CATEGORY_VALUES}) USING (feature)
GROUP BY feature
"""

ONE_HOT_INDICATORS = """
[(level = coalesce({0}::VARCHAR, 'nan'))::INT FOR level IN {0}_levels] AS {0}_hot"""

CATEGORY_LEVELS = """
coalesce(list_sort(list(DISTINCT coalesce({0}::VARCHAR, 'nan'))), []) AS {0}_levels"""

ONE_HOT_VIEWS = f"""
WITH views AS ({LABELLED_VIEWS})
SELECT ts, user_id, post_id, target, split,
       {", ".join(map(ONE_HOT_INDICATORS.format, ["gender", "os", "source", "month"]))}
FROM views,
     (SELECT {", ".join(map(CATEGORY_LEVELS.format, ["gender", "os", "source", "month"]))}
      FROM views WHERE split = 'train')
"""

SMOOTHED_RATE = """
avg(known) OVER () + coalesce(
    (avg(known) OVER (PARTITION BY {0}) - avg(known) OVER ())
        / (1 + exp(-(count(known) OVER (PARTITION BY {0}) - 20) / 10)),
    0
) AS {0}_encoded"""

TARGET_ENCODED_VIEWS = f"""
SELECT ts, user_id, post_id, target, split,
       {", ".join(map(SMOOTHED_RATE.format, ["topic", "country", "city", "exp_group", "hour"]))}
FROM (SELECT *, CASE WHEN split = 'train' THEN target END AS known FROM ({LABELLED_VIEWS}))
"""

# Each train row aggregates the train rows with a lower hash. Test rows sort last and use them all.
ORDERED_STATISTIC = """
(coalesce(sum(known) OVER earlier_{0}, 0) + 0.5::DOUBLE) / (count(known) OVER earlier_{0} + 1)
    AS {0}_statistic"""

PRECEDING_ROWS_WINDOW = """
earlier_{0} AS (
    PARTITION BY {0} ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)"""

ORDERED_TARGET_STATISTICS = f"""
SELECT ts, user_id, post_id, target, split, {", ".join(map(ORDERED_STATISTIC.format, CATEGORIES))}
FROM (
    SELECT *, CASE WHEN split = 'train' THEN target END AS known,
           dense_rank() OVER (
               ORDER BY split = 'test',
                        md5(concat_ws('|', 12345612, user_id, post_id, epoch_us(ts)))
           ) AS place
    FROM ({LABELLED_VIEWS})
)
WINDOW {", ".join(map(PRECEDING_ROWS_WINDOW.format, CATEGORIES))}
"""

# Experiments

# Compute the MD5 digest modulo 100, one hexadecimal digit at a time.
BUCKET = """
list_reduce(
    [('0x' || digit)::INT FOR digit IN string_split(md5(user_id::VARCHAR || 'my_salt'), '')],
    lambda remainder, digit: (remainder * 16 + digit) % 100
)"""

ARM = f"if({BUCKET} < 50, 'control', 'test')"

USER_ARMS = f"SELECT user_id, {BUCKET} AS bucket, {ARM} AS arm FROM user_profiles"

ARM_BALANCE = f"""
SELECT feature, coalesce(value, 'nan') AS value,
       count(*) FILTER (arm = 'control') AS control_users,
       count(*) FILTER (arm = 'test') AS test_users,
       (test_users - control_users) / sqrt(count(*)) AS z
FROM (
    SELECT arm, unnest(['all', 'gender', 'country', 'exp_group', 'os', 'source']) AS feature,
           unnest(['all', gender::VARCHAR, country, exp_group::VARCHAR, os, source]) AS value
    FROM user_profiles JOIN ({USER_ARMS}) USING (user_id)
)
GROUP BY 1, 2
"""

RESPONSE_HITS = """
SELECT served.user_id, served_ts, arm, count(DISTINCT served.post_id) AS shown_posts,
       count(DISTINCT likes.post_id) AS hit_posts,
       min(slot) FILTER (likes.post_id IS NOT NULL) AS first_hit_slot
FROM served_posts served
LEFT JOIN (SELECT * FROM feed_events WHERE action = 'like') likes
    ON likes.user_id = served.user_id AND likes.post_id = served.post_id
    AND ts BETWEEN served_ts AND served_ts + INTERVAL 1 HOUR
GROUP BY ALL
"""

# Deployed models

POST_FEATURES = f"""
SELECT post_id, topic, total_tfidf, max_tfidf, mean_tfidf, embedding
FROM posts JOIN ({TFIDF_SUMMARY}) USING (post_id) JOIN ({POST_EMBEDDINGS}) USING (post_id)
"""

# Evaluate a tree's split condition for a row. The placeholder is the split number, 1 or 2.
SPLIT_CONDITION = f"""
coalesce(CASE feature_{{0}}
    {" ".join(f"WHEN '{c}' THEN coalesce({c}::TEXT, 'nan') = category_{{0}}" for c in CATEGORIES)}
    WHEN 'age' THEN age > threshold_{{0}}
    WHEN 'total_tfidf' THEN total_tfidf > threshold_{{0}}
    WHEN 'max_tfidf' THEN max_tfidf > threshold_{{0}}
    WHEN 'mean_tfidf' THEN mean_tfidf > threshold_{{0}}
    ELSE embedding[try_cast(substr(feature_{{0}}, 5) AS INT) + 1] > threshold_{{0}}
END, false)::INT"""

LEAF_VALUE = (
    f"leaves[1 + {SPLIT_CONDITION.format(1)} + 2 * {SPLIT_CONDITION.format(2)}]"
)

SCORED_VIEWS = f"""
WITH views AS MATERIALIZED (
    SELECT *, row_number() OVER () AS view_id, hour(ts) AS hour, month(ts) AS month
    FROM feed_events
    LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN ({POST_FEATURES}) USING (post_id)
    WHERE action = 'view'
)
SELECT ts, user_id, post_id, target,
       1 / (1 + exp(-sum(leaf) FILTER (arm = 'control'))) AS control_probability,
       1 / (1 + exp(-sum(leaf) FILTER (arm = 'test'))) AS test_probability
FROM (SELECT view_id, ts, user_id, post_id, target, arm, {LEAF_VALUE} AS leaf FROM views, ranker_trees)
GROUP BY view_id, ts, user_id, post_id, target
"""

# Shapley values: a tree outputs c + c1*a + c2*b + c12*a*b for split outcomes a and b. Each split is
# first in half of the permutations, with the other at its background value, and second in the rest.
FEATURE_CONTRIBUTIONS = f"""
WITH views AS MATERIALIZED (
    SELECT *, row_number() OVER () AS view_id, hour(ts) AS hour, month(ts) AS month
    FROM feed_events
    LEFT JOIN user_profiles USING (user_id)
    LEFT JOIN ({POST_FEATURES}) USING (post_id)
    WHERE action = 'view'
),
outcomes AS MATERIALIZED (
    SELECT view_id, tree_id, {SPLIT_CONDITION.format(1)} AS a, {SPLIT_CONDITION.format(2)} AS b
    FROM views, ranker_trees
),
trees AS (
    SELECT *, leaves[2] - leaves[1] AS c1, leaves[3] - leaves[1] AS c2,
           leaves[4] - leaves[3] - leaves[2] + leaves[1] AS c12,
           sum(leaves[1] + c1 * mean_a + c2 * mean_b + c12 * mean_ab) OVER (PARTITION BY arm)
               AS base_score
    FROM ranker_trees JOIN (
        SELECT tree_id, avg(a) AS mean_a, avg(b) AS mean_b, avg(a * b) AS mean_ab
        FROM outcomes
        GROUP BY tree_id
    ) USING (tree_id)
),
contributions AS (
    SELECT arm, feature, any_value(base_score) AS base_score, sum(part) AS contribution
    FROM (
        SELECT view_id, arm, base_score, unnest([feature_1, feature_2]) AS feature,
               unnest([
                   c1 * (a - mean_a) + c12 * ((a * mean_b - mean_ab) + b * (a - mean_a)) / 2,
                   c2 * (b - mean_b) + c12 * ((b * mean_a - mean_ab) + a * (b - mean_b)) / 2
               ]) AS part
        FROM outcomes JOIN trees USING (tree_id)
    )
    GROUP BY view_id, arm, feature
)
SELECT arm, feature, avg(abs(contribution)) AS importance, min(contribution) AS min_contribution,
       max(contribution) AS max_contribution, any_value(base_score) AS base_score,
       (row_number() OVER (PARTITION BY arm ORDER BY importance DESC, feature))::INT AS position
FROM contributions
GROUP BY arm, feature
"""

LABELLED_SCORES = f"""
SELECT ts, user_id, post_id, target, if(ts < '2021-12-15', 'train', 'test') AS split,
       unnest(['control', 'test']) AS arm,
       unnest([control_probability, test_probability]) AS probability
FROM ({SCORED_VIEWS})
WHERE target IN (0, 1)
"""

# Compute AUC from the rank sum of the positives (Mann-Whitney U), using average ranks for ties.
ROC_AUC_BY_SPLIT = f"""
SELECT arm, split, sum(target)::BIGINT AS positive_count, sum(1 - target)::BIGINT AS negative_count,
       (sum(target * mean_rank) - positive_count * (positive_count + 1) / 2)
           / nullif(positive_count * negative_count, 0) AS roc_auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM ({LABELLED_SCORES})
    WINDOW by_score AS (PARTITION BY arm, split ORDER BY probability)
)
GROUP BY arm, split
"""

CLASSIFICATION_REPORT = f"""
SELECT arm, threshold,
       count(*) FILTER (probability >= threshold AND target = 1) AS tp,
       count(*) FILTER (probability >= threshold AND target = 0) AS fp,
       count(*) FILTER (probability < threshold AND target = 1) AS fn,
       count(*) FILTER (probability < threshold AND target = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT unnest(['control', 'test']) AS arm)
LEFT JOIN (SELECT * FROM ({LABELLED_SCORES}) WHERE split = 'test') USING (arm),
     (SELECT unnest([0.1, 0.2, 0.3, 0.5])::DOUBLE AS threshold)
GROUP BY arm, threshold
"""

ACCEPTANCE_GATE = f"""
WITH seen AS (
    SELECT arm, user_id, max(target) AS positive,
           row_number() OVER (PARTITION BY arm, user_id ORDER BY max(probability) DESC, post_id)
               AS place
    FROM ({LABELLED_SCORES})
    WHERE split = 'test'
    GROUP BY arm, user_id, post_id
)
SELECT arm, count(DISTINCT user_id) FILTER (positive = 1) AS user_count,
       count(DISTINCT user_id) FILTER (positive = 1 AND place <= 5) AS hit_count,
       hit_count / nullif(user_count, 0) AS hit_rate,
       coalesce(if(arm = 'control', hit_rate > 0.52, hit_rate >= 0.57), false) AS passed
FROM (SELECT unnest(['control', 'test']) AS arm) LEFT JOIN seen USING (arm)
GROUP BY arm
"""

MOST_LIKED_HIT_RATE = """
WITH likes AS (
    SELECT DISTINCT user_id, post_id, ts < '2021-12-15' AS early
    FROM feed_events
    WHERE action = 'like'
),
judged AS (SELECT DISTINCT user_id FROM likes WHERE NOT early),
popularity AS (
    SELECT post_id, count(*) FILTER (early) AS likers
    FROM posts LEFT JOIN likes USING (post_id)
    GROUP BY post_id
),
lists AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY likers DESC, post_id) AS place
    FROM (SELECT * FROM judged, popularity)
    ANTI JOIN (SELECT * FROM likes WHERE early) USING (user_id, post_id)
),
hits AS (SELECT user_id, place FROM lists JOIN likes USING (user_id, post_id) WHERE NOT early)
SELECT *, hit_count / nullif(user_count, 0) AS hit_rate
FROM (
    SELECT k::INT AS k, (SELECT count(*) FROM judged) AS user_count,
           (SELECT count(DISTINCT user_id) FROM hits WHERE place <= k) AS hit_count
    FROM range(1, 6) lengths(k)
)
"""

DEPLOYED_HIT_RATE = f"""
WITH likes AS (
    SELECT DISTINCT user_id, post_id, ts < '2021-12-15' AS early
    FROM feed_events
    WHERE action = 'like'
),
candidates AS (
    SELECT *, 0 AS hour, 12 AS month
    FROM (SELECT * FROM user_profiles, ({POST_FEATURES}))
    ANTI JOIN (SELECT * FROM likes WHERE early) USING (user_id, post_id)
),
lists AS (
    SELECT arm, user_id, post_id,
           row_number() OVER (PARTITION BY arm, user_id ORDER BY sum({LEAF_VALUE}) DESC, post_id) AS place
    FROM candidates, ranker_trees
    GROUP BY arm, user_id, post_id
),
hits AS (SELECT arm, user_id, place FROM lists JOIN likes USING (user_id, post_id) WHERE NOT early)
SELECT *, hit_count / nullif(user_count, 0) AS hit_rate
FROM (
    SELECT arm, k::INT AS k,
           (SELECT count(DISTINCT user_id) FROM likes WHERE NOT early) AS user_count,
           count(DISTINCT user_id) FILTER (place <= k) AS hit_count
    FROM (SELECT unnest(['control', 'test']) AS arm) LEFT JOIN hits USING (arm),
         range(1, 6) lengths(k)
    GROUP BY arm, k
)
"""

SNAPSHOT_SIZES = f"""
SELECT 'liked_pairs' AS data_set, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT post_id) AS post_count
FROM ({LIKED_PAIRS})
UNION ALL SELECT 'user_features', count(*), count(*), NULL FROM user_profiles
UNION ALL SELECT 'control_post_features', count(*), NULL, count(*) FROM posts
UNION ALL SELECT 'test_post_features', count(*), NULL, count(*) FROM posts
"""

REQUEST_FEATURES = f"""
SELECT DISTINCT request_id, user_id, age, {PROFILE_AS_TEXT},
       hour(request_ts)::VARCHAR AS hour, month(request_ts)::VARCHAR AS month,
       (SELECT count(*) FROM posts)
           - (SELECT count(*) FROM ({LIKED_PAIRS}) liked JOIN posts USING (post_id)
              WHERE liked.user_id = request.user_id) AS candidate_count
FROM feed_requests request JOIN user_profiles USING (user_id)
"""

CANDIDATES = f"""
SELECT *, hour(request_ts) AS hour, month(request_ts) AS month
FROM (
    SELECT *
    FROM (SELECT DISTINCT * FROM feed_requests) JOIN user_profiles USING (user_id),
         ({POST_FEATURES})
)
ANTI JOIN ({LIKED_PAIRS}) USING (user_id, post_id)
"""

# Recommendations from each arm's model for every request.
RECOMMENDATIONS = f"""
WITH scored AS (
    SELECT arm, request_id, user_id, max_posts, post_id,
           1 / (1 + exp(-sum({LEAF_VALUE}))) AS like_probability
    FROM ({CANDIDATES}), ranker_trees
    GROUP BY ALL
)
SELECT arm, request_id,
       row_number() OVER (PARTITION BY arm, request_id ORDER BY like_probability DESC, post_id)::INT
           AS position,
       user_id, post_id, like_probability, coalesce(text, '') AS text, coalesce(topic, '') AS topic
FROM scored JOIN posts USING (post_id)
QUALIFY position <= coalesce(max_posts, 10)
"""

TFIDF_RECOMMENDATIONS = (
    f"SELECT * EXCLUDE (arm) FROM ({RECOMMENDATIONS}) WHERE arm = 'control'"
)

EMBEDDING_RECOMMENDATIONS = f"""
SELECT * EXCLUDE (arm, text) FROM ({RECOMMENDATIONS}) WHERE arm = 'test'
"""

RESPONSES_BY_ARM = f"""
SELECT request_id, user_id, arm,
       coalesce(
           list({{'id': post_id, 'text': if(arm = 'test', '', text), 'topic': topic}}
                ORDER BY position) FILTER (post_id IS NOT NULL),
           []
       ) AS recommendations
FROM (SELECT DISTINCT request_id, user_id, {ARM} AS arm FROM feed_requests)
LEFT JOIN ({RECOMMENDATIONS}) USING (request_id, user_id, arm)
GROUP BY request_id, user_id, arm
"""
