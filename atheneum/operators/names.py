"""Person-name matching as record linkage between tables.

Each distinct name is expanded once to the keys that names with a common spelling
share (a pandas UDF over Arrow batches); tables are then linked by an equi-join on
``(block, key)``, never by comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atheneum.functions.name_variants import link_keys, name_variants
from atheneum.functions.text import col_of

HAN_BLOCK = (0x4E00, 0xA000)

# Characters of names with several readings, as surnames too (toneless pinyin).
SEVERAL_READINGS = """
阿 a e; 艾 ai yi; 柏 bai bo; 伯 bo bai; 薄 bo bao; 便 bian pian; 参 can shen cen; 曾 ceng zeng; 查 cha zha; 单 dan shan chan;
长 chang zhang; 朝 chao zhao; 车 che ju; 晟 sheng cheng; 盛 sheng cheng; 乘 cheng sheng; 澄 cheng deng; 重 zhong chong;
种 zhong chong; 仇 chou qiu; 褚 chu zhu; 传 chuan zhuan; 大 da dai; 弹 tan dan; 澹 dan tan; 得 de dei; 都 du dou; 繁 fan po;
佛 fo fu; 盖 gai ge; 葛 ge; 给 gei ji; 莞 guan wan; 哈 ha; 还 huan hai; 行 xing hang heng; 合 he ge; 和 he huo; 黑 hei he;
虹 hong jiang; 会 hui kuai; 奇 qi ji; 期 qi ji; 系 xi ji; 伽 jia qie ga; 贾 jia gu; 茄 qie jia; 降 jiang xiang; 强 qiang jiang;
角 jiao jue; 觉 jue jiao; 校 xiao jiao; 颉 jie xie; 解 jie xie; 劲 jin jing; 圈 quan juan; 卡 ka qia; 可 ke; 隗 wei kui;
乐 le yue; 六 liu lu; 陆 lu liu; 露 lu lou; 吕 lu lv lyu; 绿 lu lv lyu; 律 lu lv lyu; 率 shuai lu lv; 落 luo la; 万 wan mo;
秘 mi bi; 缪 miao mou miu; 乜 nie mie; 那 na nuo; 娜 na nuo; 南 nan na; 能 neng nai; 粘 nian zhan; 弄 nong long; 女 nu nv;
区 qu ou; 朴 pu piao po; 瀑 pu bao; 覃 qin tan; 亲 qin qing; 茜 qian xi; 郄 qie xi; 色 se shai; 杉 shan sha; 莎 sha suo;
召 zhao shao; 折 zhe she; 沈 shen chen; 谌 chen shen; 什 shi shen; 石 shi dan; 识 shi zhi; 似 si shi; 峙 zhi shi; 适 shi kuo;
说 shuo yue shui; 宿 su xiu; 拓 tuo ta; 调 tiao diao; 尾 wei yi; 尉 wei yu; 遗 yi wei; 洗 xi xian; 吓 xia he; 削 xiao xue;
血 xue xie; 郇 xun huan; 叶 ye xie; 於 yu wu; 俞 yu shu; 员 yuan yun; 约 yue yao; 藏 zang cang; 翟 zhai di; 湛 zhan;
着 zhe zhuo zhao; 琢 zhuo zuo; 俊 jun zun
"""


def _transliterator(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    return jvm.com.ibm.icu.text.Transliterator.getInstance("Han-Latin; Latin-ASCII; Lower")


_BLOCK_CACHE: dict[str, tuple[frozenset[str], dict[str, list[str]]]] = {}


def _block(spark: SparkSession) -> tuple[frozenset[str], dict[str, list[str]]]:
    """Readings of every character of the CJK block and the syllable
    inventory they form, transliterated once per application (about 21,000
    characters; nothing from the data reaches the driver)."""
    app = spark.sparkContext.applicationId
    if app not in _BLOCK_CACHE:
        chars = [chr(c) for c in range(*HAN_BLOCK)]
        roman = str(_transliterator(spark).transliterate(" ".join(chars))).split(" ")
        several = {ch: others for ch, *others in map(str.split, SEVERAL_READINGS.split(";"))}
        readings: dict[str, list[str]] = {}
        for ch, r in zip(chars, roman):
            opts = [r] if r.isascii() and r.isalpha() else []
            extra = several.get(ch, [])
            if opts or extra:
                readings[ch] = list(dict.fromkeys(opts + extra))
        syl = {r for rs in readings.values() for r in rs}
        _BLOCK_CACHE[app] = (frozenset(syl - {"a", "e", "o"}), readings)
    return _BLOCK_CACHE[app]


def pinyin_syllables(spark: SparkSession) -> frozenset[str]:
    """Toneless pinyin syllables: the distinct readings of the CJK block.

    Bare 'a', 'e' and 'o' are left out so that they never split a name.
    """
    return _block(spark)[0]


def han_readings(spark: SparkSession) -> dict[str, list[str]]:
    """All readings of every CJK character, the most common one first."""
    return _block(spark)[1]


def _per_name(spark: SparkSession, expand: Callable[..., list[str]]) -> Callable[[str], Column]:
    """A column function that applies ``expand`` to every name."""
    syllables, readings = _block(spark)

    @F.pandas_udf("array<string>")
    def expanded(names: pd.Series) -> pd.Series:
        return names.map(lambda n: expand(n, syllables, readings))

    return expanded


def name_variant_table(df: DataFrame, col: str) -> DataFrame:
    """(name, variant) for every distinct non-blank name of ``df[col]``.

    A name has dozens of variants, which size estimates don't count, so the table asks to be
    joined by a shuffle; it would be broadcast whole otherwise.
    """
    names = df.select(F.col(col).alias("name")).where(F.trim("name") != "").distinct()
    variants = F.explode(_per_name(df.sparkSession, name_variants)("name")).alias("variant")
    return names.select("name", variants).hint("merge")


def name_key_table(df: DataFrame, col: str) -> DataFrame:
    """(name, keys) for every distinct non-blank name of ``df[col]``; names with a common variant share a key.

    Joined by a shuffle, like ``name_variant_table``.
    """
    names = df.select(F.col(col).alias("name")).where(F.trim("name") != "").distinct()
    return names.select("name", _per_name(df.sparkSession, link_keys)("name").alias("keys")).hint("merge")


def name_match_join(
    left: DataFrame, right: DataFrame, left_name: str, right_name: str, block: str | None = None,
) -> DataFrame:
    """Distinct (left_name, right_name[, block]) whose variant sets intersect.

    Each side's distinct names are expanded once to a few keys; rows then meet in
    an equi-join on (key, block), so common surnames only meet names of the same
    block (for example the same organisation).  Nothing compares all pairs, and a
    hot (key, block) is split by adaptive skew-join handling.
    """
    bk = [block] if block else []
    out_right = right_name if right_name != left_name else f"{right_name}_right"
    lnames = left.select(F.col(left_name).alias("name"), *bk).where(F.trim("name") != "").distinct()
    rnames = right.select(F.col(right_name).alias("name"), *bk).where(F.trim("name") != "").distinct()

    def expand(names: DataFrame, as_name: str) -> DataFrame:
        keys = name_key_table(names, "name").select("name", F.explode("keys").alias("key"))
        return names.join(keys, "name").withColumnRenamed("name", as_name)

    lt, rt = expand(lnames, left_name), expand(rnames, out_right)
    return lt.join(rt, ["key", *bk]).select(left_name, out_right, *bk).distinct()


def grade_names(a: Column | str, b: Column | str, va: Column | str, vb: Column | str) -> Column:
    """1 when equal ignoring case (spaces dropped from names with no Latin
    letter), 2 when they have a spelling in common (their keys, or variants, ``va``
    and ``vb`` intersect), else 0; two Han names never get 2."""
    x, y = col_of(a), col_of(b)

    def key(c: Column) -> Column:
        low = F.lower(c)
        return F.when(c.rlike("[A-Za-z]"), low).otherwise(F.regexp_replace(low, r"\s+", ""))

    han = r"[\x{4E00}-\x{9FFF}]"
    both_han = x.rlike(han) & ~x.rlike("[A-Za-z]") & y.rlike(han) & ~y.rlike("[A-Za-z]")
    overlap = F.arrays_overlap(F.coalesce(col_of(va), F.array()), F.coalesce(col_of(vb), F.array()))
    return (
        F.when(x.isNull() | y.isNull(), F.lit(0))
        .when(key(x) == key(y), F.lit(1))
        .when(~both_han & F.coalesce(overlap, F.lit(False)), F.lit(2))
        .otherwise(F.lit(0))
    )
