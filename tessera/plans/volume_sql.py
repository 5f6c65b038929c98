"""Reference SQL (DuckDB dialect) for volume and training-log jobs.

Written per voxel with window functions and joins, independently of the slab-level
Spark operators; tests run both over the same tables and compare.
"""

_CODING = "CASE split_part(case_id, '_', 1) WHEN 'GLI' THEN 'decathlon' WHEN 'GBX' THEN 'brats' END"
_CHANNEL = "CASE modality WHEN 'flair' THEN 0 WHEN 't1' THEN 1 WHEN 't1ce' THEN 2 WHEN 't2' THEN 3 END"

# Image voxels of cases that pass validation.
_IMAGE_VOXELS = f"""
WITH slab_versions AS (SELECT DISTINCT case_id, modality, z, nx, ny, pixels FROM scan_slabs),
slabs AS (
  SELECT case_id, modality, z, any_value(nx) AS nx, any_value(ny) AS ny,
         any_value(pixels) AS pixels, count(*) AS n_versions
  FROM slab_versions GROUP BY case_id, modality, z),
per_modality AS (
  SELECT s.case_id, s.modality,
         bool_or(s.n_versions > 1) AS conflict,
         bool_or(len(s.pixels) <> s.nx * s.ny) AS bad_length,
         bool_or(s.nx <> g.nx OR s.ny <> g.ny) AS shape,
         bool_or(g.nz IS NULL) AS no_grid,
         count(*) AS n_z, min(s.z) AS z_lo, max(s.z) AS z_hi, max(g.nz) AS g_nz
  FROM slabs s LEFT JOIN scan_grids g ON s.case_id = g.case_id
  GROUP BY s.case_id, s.modality),
rejected AS (
  SELECT DISTINCT case_id FROM per_modality
  WHERE conflict OR bad_length OR coalesce(shape, true) OR no_grid
     OR n_z <> g_nz OR z_lo <> 0 OR z_hi <> g_nz - 1),
accepted AS (SELECT * FROM slabs WHERE case_id NOT IN (SELECT case_id FROM rejected)),
image_voxels AS (
  SELECT case_id, modality, CAST({_CHANNEL} AS INTEGER) AS channel,
         CAST(u.i // ny AS INTEGER) AS x, CAST(u.i % ny AS INTEGER) AS y, z,
         CAST(pixels[u.i + 1] AS DOUBLE) AS value
  FROM accepted, unnest(range(len(accepted.pixels))) AS u(i))
"""

# Validated image voxels, channel-first.
VALIDATED_VOXELS = _IMAGE_VOXELS + """
SELECT case_id, channel, x, y, z, value FROM image_voxels
"""

# Shape, counts and intensity range per case and channel.
VOLUME_PROFILES = _IMAGE_VOXELS + """
SELECT case_id, channel, CAST(max(x) + 1 AS INTEGER) AS nx, CAST(max(y) + 1 AS INTEGER) AS ny,
       CAST(max(z) + 1 AS INTEGER) AS nz, count(*) AS n_voxels,
       count(*) FILTER (WHERE isnan(value)) AS n_nan, count(*) FILTER (WHERE value = 0) AS n_zero,
       min(value) FILTER (WHERE NOT isnan(value)) AS lo, max(value) FILTER (WHERE NOT isnan(value)) AS hi
FROM image_voxels GROUP BY case_id, channel
"""

# Intensities scaled to [0, 1] per case and channel.
MINMAX_SCALED = _IMAGE_VOXELS + """,
stats AS (
  SELECT case_id, channel, min(value) FILTER (WHERE NOT isnan(value)) AS lo,
         max(value) FILTER (WHERE NOT isnan(value)) AS hi
  FROM image_voxels GROUP BY case_id, channel)
SELECT v.case_id, v.channel, v.x, v.y, v.z,
       CASE WHEN isnan(v.value) THEN v.value WHEN s.hi = s.lo THEN 0.0
            ELSE (v.value - s.lo) / (s.hi - s.lo) END AS value
FROM image_voxels v JOIN stats s USING (case_id, channel)
"""

# Non-zero intensities standardised per case and channel.
ZSCORED = _IMAGE_VOXELS + """,
stats AS (
  SELECT case_id, channel, avg(value) AS mean, stddev_pop(value) AS sd
  FROM image_voxels WHERE NOT isnan(value) AND value <> 0 GROUP BY case_id, channel)
SELECT v.case_id, v.channel, v.x, v.y, v.z,
       CASE WHEN isnan(v.value) OR v.value = 0 THEN v.value
            ELSE (v.value - s.mean) / CASE WHEN s.sd = 0 THEN 1.0 ELSE s.sd END END AS value
FROM image_voxels v LEFT JOIN stats s USING (case_id, channel)
"""

# Cases having all four modalities, channels in flair, t1, t1ce, t2 order.
STACKED_MODALITIES = _IMAGE_VOXELS + """,
complete AS (SELECT case_id FROM image_voxels GROUP BY case_id HAVING count(DISTINCT modality) = 4)
SELECT case_id, channel, x, y, z, value FROM image_voxels WHERE case_id IN (SELECT case_id FROM complete)
"""

# Label voxels: distinct slabs, cases with differing copies dropped.
_LABEL_VOXELS = f"""
WITH label_versions AS (SELECT DISTINCT case_id, z, nx, ny, labels FROM label_slabs),
label_keys AS (
  SELECT case_id, z, count(*) AS n FROM label_versions GROUP BY case_id, z),
bad AS (SELECT DISTINCT case_id FROM label_keys WHERE n > 1),
label_voxels AS (
  SELECT case_id, CAST(u.i // ny AS INTEGER) AS x, CAST(u.i % ny AS INTEGER) AS y, z,
         labels[u.i + 1] AS label, {_CODING} AS coding
  FROM label_versions, unnest(range(len(label_versions.labels))) AS u(i)
  WHERE case_id NOT IN (SELECT case_id FROM bad))
"""

# Voxel count of each code per case, flagging codes outside the case's coding.
LABEL_CODE_COUNTS = _LABEL_VOXELS + """
SELECT v.case_id, v.label AS code, count(*) AS n_voxels,
       bool_or(c.code IS NOT NULL) AS valid
FROM label_voxels v LEFT JOIN (SELECT DISTINCT coding, code FROM label_codes) c
  ON v.coding = c.coding AND v.label = c.code
GROUP BY v.case_id, v.label
"""

_RECODED = _LABEL_VOXELS + """,
recoded AS (
  SELECT case_id, x, y, z, CASE WHEN coding = 'brats' AND label = 4 THEN 3 ELSE label END AS label
  FROM label_voxels)
"""

# Labels with BraTS enhancing tumour 4 recoded to 3.
RECODED_LABELS = _RECODED + """
SELECT case_id, x, y, z, label FROM recoded
"""

# Recoded labels with every voxel outside class 1 blanked.
ISOLATED_CLASS_ONE = _RECODED + """
SELECT case_id, x, y, z, CASE WHEN label = 1 THEN label END AS label FROM recoded
"""

# One 0/1 channel per class 0..3 of the recoded labels.
ONE_HOT_LABELS = _RECODED + """
SELECT case_id, CAST(c.channel AS INTEGER) AS channel, x, y, z,
       CASE WHEN label = c.channel THEN 1.0 ELSE 0.0 END AS value
FROM recoded, (SELECT unnest(range(4)) AS channel) c
"""

_REGIONS = _LABEL_VOXELS + """,
named AS (
  SELECT v.case_id, v.x, v.y, v.z, c.class_name
  FROM label_voxels v LEFT JOIN (SELECT DISTINCT coding, code, class_name FROM label_codes) c
    ON v.coding = c.coding AND v.label = c.code),
regions AS (
  SELECT case_id, 0 AS channel, x, y, z,
         CASE WHEN class_name IN ('necrotic', 'enhancing') THEN 1.0 ELSE 0.0 END AS value FROM named
  UNION ALL
  SELECT case_id, 1, x, y, z,
         CASE WHEN class_name IN ('necrotic', 'enhancing', 'edema') THEN 1.0 ELSE 0.0 END FROM named
  UNION ALL
  SELECT case_id, 2, x, y, z, CASE WHEN class_name = 'enhancing' THEN 1.0 ELSE 0.0 END FROM named)
"""

# Nested tumour-core, whole-tumour and enhancing masks.
REGION_MASKS = _REGIONS + """
SELECT case_id, CAST(channel AS INTEGER) AS channel, x, y, z, value FROM regions
"""

_LOGIT_VOXELS = """
logit_voxels AS (
  SELECT run_id, case_id, channel, CAST(u.i // ny AS INTEGER) AS x, CAST(u.i % ny AS INTEGER) AS y, z,
         CAST("values"[u.i + 1] AS DOUBLE) AS v
  FROM logit_slabs, unnest(range(len(logit_slabs."values"))) AS u(i))
"""

_SIGMOID = """,
""" + _LOGIT_VOXELS + """,
sigmoid_masks AS (
  SELECT run_id, case_id, channel, x, y, z,
         CASE WHEN isnan(v) THEN 0.0 WHEN 1.0 / (1.0 + exp(-v)) >= 0.5 THEN 1.0 ELSE 0.0 END AS value
  FROM logit_voxels WHERE starts_with(run_id, 'reg-'))
"""

_SOFTMAX = """,
softmax_in AS (
  SELECT *, max(v) OVER w AS top, bool_or(isnan(v)) OVER w AS bad
  FROM logit_voxels WHERE starts_with(run_id, 'cls-')
  WINDOW w AS (PARTITION BY run_id, case_id, x, y, z)),
softmax_masks AS (
  SELECT run_id, case_id, channel, x, y, z,
         CASE WHEN bad THEN 0.0
              WHEN exp(v - top) / sum(exp(v - top)) OVER (PARTITION BY run_id, case_id, x, y, z) >= 0.25
              THEN 1.0 ELSE 0.0 END AS value
  FROM softmax_in)
"""

# Binary region masks of region runs.
SIGMOID_MASKS = "WITH " + _LOGIT_VOXELS + """,
sigmoid_masks AS (
  SELECT run_id, case_id, channel, x, y, z,
         CASE WHEN isnan(v) THEN 0.0 WHEN 1.0 / (1.0 + exp(-v)) >= 0.5 THEN 1.0 ELSE 0.0 END AS value
  FROM logit_voxels WHERE starts_with(run_id, 'reg-'))
SELECT * FROM sigmoid_masks
"""

# Four-class masks by softmax and threshold 0.25.
SOFTMAX_MASKS = "WITH " + _LOGIT_VOXELS + _SOFTMAX + """
SELECT * FROM softmax_masks
"""

# Label of the highest channel whose class mask is on, 0 when none is.
MERGED_LABELS = "WITH " + _LOGIT_VOXELS + _SOFTMAX + """
SELECT run_id, case_id, x, y, z,
       CAST(coalesce(max(channel) FILTER (WHERE value = 1.0), 0) AS INTEGER) AS label
FROM softmax_masks GROUP BY run_id, case_id, x, y, z
"""

_DICE = _REGIONS + _SIGMOID + _SOFTMAX + """,
recoded AS (
  SELECT case_id, x, y, z, CASE WHEN coding = 'brats' AND label = 4 THEN 3 ELSE label END AS label
  FROM label_voxels),
one_hot AS (
  SELECT case_id, CAST(c.channel AS INTEGER) AS channel, x, y, z,
         CASE WHEN label = c.channel THEN 1.0 ELSE 0.0 END AS value
  FROM recoded, (SELECT unnest(range(4)) AS channel) c),
pairs AS (
  SELECT p.run_id, p.case_id, p.channel, p.value AS p, t.value AS t
  FROM sigmoid_masks p JOIN regions t USING (case_id, channel, x, y, z)
  UNION ALL
  SELECT p.run_id, p.case_id, p.channel, p.value, t.value
  FROM softmax_masks p JOIN one_hot t USING (case_id, channel, x, y, z) WHERE p.channel <> 0),
dice AS (
  SELECT run_id, case_id, CAST(channel AS INTEGER) AS channel,
         CASE WHEN sum(t) > 0 THEN 2 * sum(p * t) / (sum(p) + sum(t)) END AS dice
  FROM pairs GROUP BY run_id, case_id, channel)
"""

# Dice per run, case and channel.
DICE_PER_CASE = _DICE + """
SELECT run_id, case_id, channel, dice FROM dice
"""

# Mean Dice per run and channel over cases with a value.
DICE_PER_CLASS = _DICE + """
SELECT run_id, channel, coalesce(avg(dice), 0.0) AS dice, count(dice) AS n_cases
FROM dice GROUP BY run_id, channel
"""

# Mean over cases of each case's channel mean, per run.
DICE_OVERALL = _DICE + """,
case_means AS (SELECT run_id, case_id, avg(dice) AS m FROM dice GROUP BY run_id, case_id)
SELECT run_id, coalesce(avg(m), 0.0) AS dice, count(m) AS n_cases FROM case_means GROUP BY run_id
"""

# Per epoch: mean step loss, validation values and time.
EPOCH_HISTORY = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, epoch, step, name
                               ORDER BY logged_at DESC, value DESC) AS r
  FROM train_metrics),
vals AS (SELECT run_id, epoch, step, name, value FROM ranked WHERE r = 1)
SELECT run_id, epoch,
       avg(value) FILTER (WHERE name = 'loss') AS loss,
       avg(value) FILTER (WHERE name = 'val_mean_dice') AS dice,
       avg(value) FILTER (WHERE name = 'val_dice_tc') AS tc,
       avg(value) FILTER (WHERE name = 'val_dice_wt') AS wt,
       avg(value) FILTER (WHERE name = 'val_dice_et') AS et,
       avg(value) FILTER (WHERE name = 'val_loss') AS val_loss,
       avg(value) FILTER (WHERE name = 'epoch_seconds') AS seconds
FROM vals GROUP BY run_id, epoch
"""

# Record epochs of validation Dice and the best per run.
BEST_EPOCHS = "WITH history AS (" + EPOCH_HISTORY + """),
walk AS (
  SELECT run_id, epoch, dice,
         coalesce(max(dice) OVER (PARTITION BY run_id ORDER BY epoch
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1.0) AS before,
         sum(coalesce(seconds, 0.0)) OVER (PARTITION BY run_id ORDER BY epoch
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS elapsed
  FROM history),
records AS (SELECT * FROM walk WHERE dice IS NOT NULL AND dice > before)
SELECT run_id, epoch, dice, elapsed, epoch = max(epoch) OVER (PARTITION BY run_id) AS is_best
FROM records
"""

# Cases with layout, sorted image paths, label path and pairing status.
CASE_MANIFEST = r"""
WITH files AS (
  SELECT path, regexp_extract(path, '[^/]+$', 0) AS name,
         regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder,
         regexp_extract(path, '/(imagesTr|imagesTs|labelsTr)/([^/]+)\.nii(\.gz)?$', 1) AS a_dir,
         regexp_extract(path, '/(imagesTr|imagesTs|labelsTr)/([^/]+)\.nii(\.gz)?$', 2) AS a_case
  FROM volume_files),
usable AS (
  SELECT * FROM files
  WHERE NOT starts_with(name, '.') AND (ends_with(name, '.nii') OR ends_with(name, '.nii.gz'))),
tagged AS (
  SELECT path,
         CASE WHEN a_dir <> '' THEN a_case ELSE folder END AS case_id,
         CASE WHEN a_dir <> '' THEN 'A' ELSE 'B' END AS layout,
         CASE WHEN a_dir LIKE 'images%' THEN 'image'
              WHEN a_dir <> '' THEN 'label'
              WHEN regexp_extract(name, '^(.+)_(flair|t1|t1ce|t2)\.nii(\.gz)?$', 1) = folder THEN 'image'
              WHEN regexp_extract(name, '^(.+)_seg\.nii(\.gz)?$', 1) = folder THEN 'label'
              WHEN regexp_matches(name, '_Segm\.nii(\.gz)?$') THEN 'segm' END AS role
  FROM usable),
cases AS (
  SELECT case_id, min(layout) AS layout,
         coalesce(list_sort(list(path) FILTER (WHERE role = 'image')), []) AS image_paths,
         coalesce(min(path) FILTER (WHERE role = 'label'),
                  CASE WHEN count(*) FILTER (WHERE role = 'segm') = 1
                       THEN min(path) FILTER (WHERE role = 'segm') END) AS label_path
  FROM tagged WHERE role IS NOT NULL GROUP BY case_id)
SELECT case_id, layout, image_paths, label_path,
       CASE WHEN len(image_paths) > 0 AND label_path IS NOT NULL THEN 'paired'
            WHEN len(image_paths) > 0 THEN 'image only' ELSE 'label only' END AS status
FROM cases
"""

# Cases and batches of two per split, from the split sizes of the paired cases.
SPLIT_SUMMARY = "WITH manifest AS (" + CASE_MANIFEST + """),
n AS (SELECT count(*) AS n FROM manifest WHERE status = 'paired'),
sizes AS (
  SELECT CAST(ceil(0.2 * n) AS BIGINT) AS v,
         CAST(ceil(0.25 * (n - ceil(0.2 * n))) AS BIGINT) AS t, n FROM n)
SELECT 'training' AS split, n - v - t AS n_cases, CAST(ceil((n - v - t) / 2.0) AS BIGINT) AS n_batches FROM sizes
UNION ALL SELECT 'validation', v, CAST(ceil(v / 2.0) AS BIGINT) FROM sizes
UNION ALL SELECT 'test', t, CAST(ceil(t / 2.0) AS BIGINT) FROM sizes
"""
